"""Build a star schema from any flat table according to a specification."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from lagoa.functions.keys import all_not_null, fingerprint
from lagoa.operators.computed import with_computed
from lagoa.session import run_concurrently
from lagoa.sources.tables import TableProperties, Table

# A Column or a SQL expression string.
Expression = Column | str
TableResolver = Callable[[str], Table]

# Table property recording whether the fact table was written with one row per group.
UNIQUE = "unique"


class InvalidStar(ValueError):
    """Raised when a star specification is incompatible with the source schema."""


@dataclass(frozen=True)
class Dimension:
    """A dimension of distinct `attributes` from source rows with no null `required` columns.

    `derived` columns are computed from the attributes. `key` is an attribute or a derived column.
    """

    name: str
    key: str
    attributes: Sequence[str]
    required: Sequence[str] = ()
    derived: Mapping[str, Expression] = field(default_factory=dict)

    def members(self, source: DataFrame) -> DataFrame:
        df = source.filter(all_not_null(*self.required)).select(*self.attributes)
        derived = {
            name: _to_column(expression) for name, expression in self.derived.items()
        }
        return with_computed(df.distinct(), derived)

    def key_value(self) -> Column:
        """Return the key expression, usable on any DataFrame that has its input columns."""
        return (
            _to_column(self.derived[self.key])
            if self.key in self.derived
            else F.col(self.key)
        )


@dataclass(frozen=True)
class Star:
    """Specification of a fact table `name`, its `measures` per `grain`, and its dimensions.

    The fact table contains `columns` (grain columns or dimension keys) and the measures.
    """

    name: str
    dimensions: Sequence[Dimension]
    grain: Sequence[str]
    columns: Sequence[str]
    measures: Mapping[str, Expression]

    @classmethod
    def from_dict(cls, spec: Mapping) -> "Star":
        """Create a specification from parsed JSON, with expressions given as SQL strings."""
        return cls(
            **{
                **spec,
                "dimensions": [Dimension(**entry) for entry in spec["dimensions"]],
            }
        )

    def check(self, source: DataFrame) -> None:
        """Raise `InvalidStar` unless every table of the star can be built from `source`."""
        required_cols = set(self.grain)
        for dimension in self.dimensions:
            required_cols.update(dimension.attributes, dimension.required)
            required_cols.update({dimension.key} - set(dimension.derived))
        if missing := sorted(required_cols - set(source.columns)):
            raise InvalidStar(
                f"{self.name}: the source has no column {', '.join(missing)}"
            )
        try:
            self.with_keys(source.select(*self.grain)).select(*self.columns)
            self.fact(source, self.members(source))
        except AnalysisException as error:
            raise InvalidStar(f"{self.name}: {error.getMessage()}") from error

    def members(self, source: DataFrame) -> dict[str, DataFrame]:
        """Build a DataFrame for each dimension, keyed by dimension name."""
        return {
            dimension.name: dimension.members(source) for dimension in self.dimensions
        }

    def with_keys(self, df: DataFrame) -> DataFrame:
        keys = {
            dim.key: dim.key_value()
            for dim in self.dimensions
            if dim.key in dim.derived
        }
        return with_computed(df, keys)

    def groups(
        self,
        source: DataFrame,
        columns: Sequence[str] = (),
        measures: Mapping[str, Expression] | None = None,
    ) -> DataFrame:
        """Aggregate to the fact grain, returning `columns`, the dimension keys and the measures.

        This is the largest shuffle of a load. Unselected grain columns, such as long names, are
        only needed to distinguish groups, so those of atomic type are shuffled as one fingerprint.
        """
        output_cols = list(
            dict.fromkeys([*columns, *(dim.key for dim in self.dimensions)])
        )
        omitted_fields = [
            source.schema[name] for name in self.grain if name not in output_cols
        ]
        atomic_cols = [
            col.name for col in omitted_fields if isinstance(col.dataType, AtomicType)
        ]
        nested_cols = [
            col.name for col in omitted_fields if col.name not in atomic_cols
        ]
        measures = measures or self.measures
        return (
            self.with_keys(source)
            .groupBy(
                *output_cols,
                *nested_cols,
                *(fingerprint(*atomic_cols) if atomic_cols else ()),
            )
            .agg(
                *(_to_column(measure).alias(name) for name, measure in measures.items())
            )
            .select(*output_cols, *measures)
        )

    def fact(
        self, source: DataFrame, members: Mapping[str, DataFrame], unique: bool = False
    ) -> DataFrame:
        """Build the fact table from the groups whose keys match all dimensions.

        Duplicate dimension keys fan a group out to one row per match, unless `unique` is set.
        Only the dimensions' key columns are read. Spark broadcasts those that are small enough
        and otherwise shuffles, splitting skewed partitions.
        """
        fact_df = self.groups(source, self.columns)
        for dimension in self.dimensions:
            keys = members[dimension.name].select(dimension.key)
            fact_df = fact_df.join(
                keys, dimension.key, "left_semi" if unique else "inner"
            )
        return fact_df.select(*self.columns, *self.measures)


def write_dimensions(
    star: Star,
    source: DataFrame,
    resolve_table: TableResolver,
    only: Collection[str] | None = None,
    notes: TableProperties | None = None,
) -> None:
    """Overwrite all dimension tables, or those in `only`. Each scans just the columns it needs."""
    writes = [
        partial(
            resolve_table(dimension.name).overwrite,
            dimension.members(source),
            notes=notes,
        )
        for dimension in star.dimensions
        if only is None or dimension.name in only
    ]
    run_concurrently(source.sparkSession, writes)


def read_dimensions(star: Star, resolve_table: TableResolver) -> dict[str, DataFrame]:
    return {
        dimension.name: resolve_table(dimension.name).read()
        for dimension in star.dimensions
    }


def write_fact(
    star: Star,
    source: DataFrame,
    resolve_table: TableResolver,
    unique: bool = False,
    notes: TableProperties | None = None,
) -> Table:
    """Overwrite the fact table, joining against the stored dimension tables."""
    fact = star.fact(source, read_dimensions(star, resolve_table), unique)
    return resolve_table(star.name).overwrite(
        fact, notes={**(notes or {}), UNIQUE: unique}
    )


def write_star(
    star: Star, source: DataFrame, resolve_table: TableResolver, unique: bool = False
) -> Table:
    """Validate the specification, overwrite the dimensions and fact, and return the fact table."""
    star.check(source)
    write_dimensions(star, source, resolve_table)
    return write_fact(star, source, resolve_table, unique)


def _to_column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression
