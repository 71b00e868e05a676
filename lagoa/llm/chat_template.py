"""Format conversations as training text with a loss mask, and parse them back into turns.

A turn consists of `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. Every
special token starts with `<|`, so text is escaped by adding a backslash wherever `<` and `|` are
separated by zero or more backslashes. Escaping is reversible and leaves ordinary text unchanged.
Roles are URL-encoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.llm.corpus import document_text
from lagoa.llm.reply_trees import select_best_branches, turns_to_messages
from lagoa.sources.datasets import open_dataset

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_BRANCH_COLUMNS = ["conv_id", "leaf_id", "branch_score"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_branches(
    turns_df: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Return one row per branch with its `formatted` text and `loss_spans`.

    `turns_df` is the output of `reply_trees.select_best_branches`. The spans are the (start, end)
    code point offsets of the texts from `loss_roles`, with an exclusive end. A null role or text
    becomes an empty string, and no text is truncated. Each branch is aggregated into a single
    value, so like any row it must fit in one task's memory.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    parts_df = turns_df.select(
        *_BRANCH_COLUMNS,
        "position",
        role.isin(*loss_roles).alias("trained"),
        F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")).alias("header"),
        escape(document_text()).alias("body"),
    )
    rendered = F.concat("header", "body", F.lit(TURN_END))
    end = F.sum(F.length(rendered)).over(
        Window.partitionBy(_BRANCH_COLUMNS).orderBy("position")
    )
    end -= len(TURN_END)
    span = F.struct((end - F.length("body")).alias("start"), end.alias("end"))
    turn = F.struct(
        "position", rendered.alias("text"), F.when(F.col("trained"), span).alias("span")
    )
    sorted_turns = F.sort_array(F.collect_list("turn"))
    return (
        parts_df.withColumn("turn", turn)
        .groupBy(_BRANCH_COLUMNS)
        .agg(
            F.array_join(sorted_turns["text"], "").alias("formatted"),
            F.array_compact(sorted_turns["span"]).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original (role, text) turns."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(turn, "\n", 2)
        role = F.url_decode(role_and_text[0])
        text = unescape(role_and_text[1])
        return F.struct(role.alias("role"), text.alias("text"))

    turn_pattern = rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"
    return F.transform(
        F.regexp_extract_all(formatted, F.lit(turn_pattern), 1), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span.start + 1, span.end - span.start)),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged conversation as training text, with loss spans for assistant turns."""
    turns_df = open_dataset(spark, data_dir, "conversations")
    formatted_df = format_branches(select_best_branches(turns_to_messages(turns_df)))
    return formatted_df.select("conv_id", "formatted", "loss_spans")
