import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lagoa.llm.token_counts import (
    build_length_histogram,
    compute_length_quantiles,
    compute_truncated_totals,
)
from lagoa.llm.tokenizer import SEGMENT_CHARS, Vocabulary
from tests.llm.corpora import make_documents, random_prose, with_clashing_columns


def vocabulary_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("segment_chars", [SEGMENT_CHARS, 1])
def test_token_ids_match_tokenizers_library(name, segment_chars, monkeypatch):
    monkeypatch.setattr("lagoa.llm.tokenizer.SEGMENT_CHARS", segment_chars)
    rng = random.Random(3)
    code_points = [*range(0x520), *range(0x2000, 0x2030), 0x20AC, 0x4E2D, 0x1F600]
    parts = [*"abe19 \n\t.'", "  ", "'s", "'ll", "the", "\r\n", "\x1c", "\x85", "\xa0"]
    texts = [f"a{c}b {c}{c} 1{c}2 .{c}  {c}'s\n{c}" for c in map(chr, code_points)]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3_000)]
    texts += [
        "a <|endoftext|> b",
        " " * 50_000 + "x",
        "ab" * 50_000,
        random_prose(rng, 5_000),
    ]
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    actual = Vocabulary(vocabulary_file(name)).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == expected


def test_histogram_gives_exact_totals_quantiles_and_truncation_counts(spark):
    rng = random.Random(4)
    rows = [(i, random_prose(rng, rng.randint(1, 12))) for i in range(94)]
    rows += [(None, "no id"), (1, "twice"), (1, "twice"), (2, None), (3, "")]
    rows += [(4, random_prose(rng, 40_000))]
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    sizes = sorted(len(tokenizer.encode(text or "").ids) for _, text in rows)

    def truncation_stats(limit):
        return sum(size > limit for size in sizes), sum(
            min(size, limit) for size in sizes
        )

    histogram = build_length_histogram(
        with_clashing_columns(make_documents(spark, rows)), Vocabulary()
    )
    assert sorted(histogram.collect()) == [
        (
            size,
            sizes.count(size),
            n_longer,
            sum(sizes[100 - n_longer :]),
            (100 - n_longer) / 100,
            retained_tokens,
        )
        + (100, sum(sizes))
        for size in sorted(set(sizes))
        for n_longer, retained_tokens in [truncation_stats(size)]
    ]
    limits = [0, 1, 10, 2048, 10**7]
    actual = compute_truncated_totals(histogram, limits).collect()
    assert sorted(actual) == [(limit, *truncation_stats(limit)) for limit in limits]
    assert dict(
        compute_length_quantiles(histogram, [0, 0.07, 0.5, 0.995, 1]).collect()
    ) == {
        0: sizes[0],
        0.07: sizes[6],
        0.5: sizes[49],
        0.995: sizes[99],
        1: sizes[99],
    }


def test_empty_input(spark):
    assert (
        build_length_histogram(make_documents(spark, []), Vocabulary()).collect() == []
    )
