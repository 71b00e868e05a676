"""Logistic regression on low-cardinality features, in a single pass over the training data."""

from collections.abc import Mapping
from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagoa.functions.numbers import clamp
from lagoa.sources.workspace import materialize

MAX_CELLS = 1_000_000

_L2_PENALTY = 1.0


def fit_logistic(
    examples: DataFrame, features: Mapping[str, int], label_col: str
) -> Column:
    """Fit a model and return the probability of `label_col` as an expression over the features.

    `features` maps each column to its maximum level. Values are clamped between 0 and that level
    and truncated to integers. The fit needs only the example count per combination of levels.
    Counts are integers, so the model is identical regardless of how the input is partitioned.
    """
    if prod(max_level + 1 for max_level in features.values()) > MAX_CELLS:
        raise ValueError(
            f"the features have more than {MAX_CELLS} combinations of levels"
        )
    levels = [
        F.coalesce(
            clamp(F.col(name).cast("double"), 0, max_level).cast("int"), F.lit(0)
        )
        for name, max_level in features.items()
    ]
    scaled = [level / max_level for level, max_level in zip(levels, features.values())]
    training_df = examples.select(
        F.array(*scaled).alias("x"), F.col(label_col).eqNullSafe(True).alias("y")
    )
    # One pseudo-observation per class keeps the fit finite when a class never occurs.
    prior = examples.sparkSession.range(2, numPartitions=1)
    prior = prior.select(F.lit([0.0] * len(scaled)), F.col("id") == 1)
    counts = materialize(training_df.union(prior).groupBy("x", "y").count(), "cells")
    ordered = counts.coalesce(1).sortWithinPartitions("x", "y")
    model = LogisticRegression(
        featuresCol="x",
        labelCol="y",
        weightCol="count",
        regParam=_L2_PENALTY / counts.agg(F.sum("count")).first()[0],
        standardization=False,
    ).fit(
        ordered.withColumns(
            {"x": array_to_vector(F.col("x")), "y": F.col("y").cast("int")}
        )
    )
    terms = (
        value * float(weight)
        for value, weight in zip(scaled, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
