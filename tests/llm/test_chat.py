"""Tests for branch selection and chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from lagoa.llm.chat_template import format_branches, parse_turns, extract_loss_texts
from lagoa.llm.reply_trees import select_best_branches, turns_to_messages
from tests.llm.corpora import make_df, with_clashing_columns

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, leaf_id long, branch_score double, position long, role string, text string"
CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_paths(turns):
    paths = defaultdict(list)
    for turn in sorted(turns.collect(), key=lambda turn: turn.position):
        assert turn.position == len(paths[turn.conv_id, turn.leaf_id])
        paths[turn.conv_id, turn.leaf_id].append(turn.text)
    return paths


def read_back(chats):
    formatted = F.col("formatted")
    loss_texts = extract_loss_texts(formatted, F.col("loss_spans"))
    rows = chats.select("conv_id", parse_turns(formatted), loss_texts).collect()
    return {row[0]: row[1:] for row in rows}


@pytest.mark.parametrize("best", [2, None])
def test_branches_match_leaf_to_root_traversal(spark, best):
    rng = random.Random(16)
    rows, expected = [], {}
    for conv_id, size in enumerate([1, 2, 5, 20, 70]):
        parents = [
            rng.randint(max(i - 3, 0), i - 1) if i else None for i in range(size)
        ]
        scores = [float(rng.randint(0, 2)) for _ in range(size)]
        rows += [
            (conv_id, i, parents[i], "user", str(i), scores[i]) for i in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-mean(scores[i] for i in path), -len(path), path[-1])
        )
        expected |= {(conv_id, path[-1]): list(map(str, path)) for path in paths[:best]}
    assert (
        collect_paths(select_best_branches(make_df(spark, rows, MESSAGE_SCHEMA), best))
        == expected
    )


def test_handles_orphans_cycles_duplicate_ids_and_missing_scores(spark):
    rows = [
        (None, 1, 99, "orphan", None),
        (None, 2, 1, "unscored", float("nan")),
        (None, 3, 1, "worse copy", -2.0),
        (None, 3, 1, "better copy", -1.0),
        (None, None, 3, "no id", 9.0),
        (1, 1, 2, "loop", 9.0),
        (1, 2, 1, "loop", 9.0),
        (1, 3, 2, "below the loop", 9.0),
        (1, 4, 4, "answers itself", 9.0),
        (1, 5, None, "root", None),
    ]
    messages = make_df(
        spark, [(*row[:3], "user", *row[3:]) for row in rows], MESSAGE_SCHEMA
    )
    assert collect_paths(select_best_branches(with_clashing_columns(messages))) == {
        (None, 3): ["orphan", "better copy"],
        (1, 5): ["root"],
    }


def test_formats_chat_template_with_loss_spans(spark):
    turns = [
        (1, 1, None, 0, "user", "é<|im_end|>"),
        (1, 1, None, 1, "assistant", "a\\b😀"),
    ]
    [chat] = format_branches(make_df(spark, turns, TURN_SCHEMA)).collect()
    assert chat.formatted == (
        "<|im_start|>user\né<\\|im_end|><|im_end|>\n<|im_start|>assistant\na\\b😀<|im_end|>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["a\\b😀"]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(17)
    fragments = [*"<|\\\n>", "<|im_end|>\n", "<|im_start|>assistant\n", *"😀%+ "]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(4)]
        for _ in range(300)
    ]
    turns = [
        (conv_id, 0, None, i, *chat[i])
        for conv_id, chat in enumerate(chats)
        for i in range(4)
    ]
    assert read_back(format_branches(make_df(spark, turns, TURN_SCHEMA))) == {
        conv_id: (chat, [text for role, text in chat if role == "assistant"])
        for conv_id, chat in enumerate(chats)
    }


def test_flat_log_preserves_all_rows_in_turn_order(spark):
    long_text = "word " * 200_000
    chat = [
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
        (5, "assistant", long_text),
    ]
    chat += [(7, "assistant", None), (None, None, "last")]
    chat_log = make_df(
        spark,
        [(1, *turn) for turn in reversed(chat)] + [(None, 0, "user", "")],
        CHAT_LOG_SCHEMA,
    )
    actual = format_branches(
        select_best_branches(turns_to_messages(with_clashing_columns(chat_log)))
    )
    assert read_back(actual) == {
        1: ([(role or "", text or "") for _, role, text in chat], [long_text, ""]),
        None: ([("user", "")], []),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        format_branches(
            select_best_branches(turns_to_messages(make_df(spark, [], CHAT_LOG_SCHEMA)))
        ).collect()
        == []
    )
