"""Small synthetic corpora and pure-Python reference implementations of several operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = """
    id size keys prefix key row group order own range rank copy uses col part shard weight target
    taken score predicted secrets token n_tokens n_shingles component_id held_out length piece
    sequence_id offset identity epoch vector point copies kept position
""".split()


def make_df(spark, rows, schema):
    schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(2)


def make_documents(spark, texts, sources=None):
    """Build a documents DataFrame from texts or (doc_id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (
            doc_id,
            text,
            "en",
            sources[i] if sources else "web",
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(pairs)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df):
    names = [name for name in [*CLASHING_NAMES, "a.b"] if name not in df.columns]
    return df.withColumns({name: F.lit("extra") for name in names})


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate text that mixes random pseudo-words with English stop words."""
    syllables = "an be co du el fa gi ho ir ju ka lo mi ne or pa ru si te un".split()
    return " ".join(
        (
            rng.choice(["the", "a", "is", "of", "and", "to"])
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def split_words(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_jaccard_clusters(sets, threshold_pct=75):
    """Cluster (id, set) tuples by brute-force pairwise Jaccard similarity."""
    edges = [
        (a, b)
        for a, left in sets
        for b, right in sets
        if a < b
        and left
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    return reference_components([node for node, _ in sets], edges)


def sorted_tuples(rows):
    return sorted((tuple(row) for row in rows), key=repr)
