import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lagoa.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    minimum_slack_patterns,
    pack_chunks,
    build_packing_manifest,
)
from lagoa.llm.tokenizer import Vocabulary
from tests.llm.corpora import (
    make_documents,
    make_df,
    sorted_tuples,
    random_prose,
    with_clashing_columns,
)


def collect_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, end = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_includes_longest_remaining_chunk_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in minimum_slack_patterns(Counter(lengths), 20):
        for _ in range(repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            sums = (
                sum(subset)
                for n in range(len(others) + 1)
                for subset in combinations(others, n)
            )
            assert sum(pattern.elements()) == longest + max(
                s for s in sums if longest + s <= 20
            )
            assert longest in pattern and pattern <= remaining
            remaining -= pattern
    assert not remaining


def test_needs_fewer_bins_than_best_fit_decreasing():
    patterns = minimum_slack_patterns(Counter([4, 4, 3, 3, 3, 3]), 10)
    assert list(patterns) == [(Counter([4, 3, 3]), 2)]


def test_pattern_count_is_bounded_for_billions_of_chunks():
    rng = random.Random(5)
    counts = {length: rng.randrange(1, 10**8) for length in range(1, 2049)}
    assert sum(1 for _ in minimum_slack_patterns(counts, 2048)) < 3 * 2048


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(6)
    texts = [random_prose(rng, rng.randint(1, 60)) for _ in range(300)]
    texts += [None, "", " a" * 63, " a" * 64, " a" * 127, random_prose(rng, 20_000)]
    packed = pack_chunks(
        tokenize_and_chunk(make_documents(spark, texts), Vocabulary(), capacity=64),
        capacity=64,
    )
    chunks = sorted(packed.collect())
    sequences = collect_sequences(chunks, 64)
    assert len(sequences) <= sum(chunk.length for chunk in chunks) / 64 * 1.02

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    unpacked = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == len(unpacked[chunk.doc_id])
        assert chunk.piece == 0 or chunk.length == 64
        unpacked[chunk.doc_id].extend(
            sequence_tokens[chunk.sequence_id][chunk.offset :][: chunk.length]
        )
    assert unpacked == {
        i: tokenizer.encode(text or "").ids + [0] for i, text in enumerate(texts)
    }
    assert [sum(chunk.doc_id == i for chunk in chunks) for i in (302, 303, 304)] == [
        1,
        2,
        2,
    ]


def test_packs_empty_documents_with_null_and_duplicate_ids(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(None, None), (1, ""), (1, "")])
    )
    actual = build_packing_manifest(docs, Vocabulary()).collect()
    assert len(collect_sequences(actual, 2048)) == 1
    eos_checksum = zlib.crc32(bytes(4))
    assert sorted_tuples(row[:5] for row in actual) == [
        (doc_id, 0, 0, 1, eos_checksum) for doc_id in (1, 1, None)
    ]


def test_packing_is_independent_of_partitioning_and_skips_invalid_lengths(spark):
    rows = [(i, 0, length) for i, length in enumerate([3, 4, 5] * 20 + [None, 0, 11])]
    chunks = with_clashing_columns(
        make_df(spark, rows, "doc_id long, piece int, length long")
    )
    actual = sorted(pack_chunks(chunks, 10).collect())
    assert actual == sorted(pack_chunks(chunks.repartition(3), 10).collect())
    assert len(collect_sequences(actual[:60], 10)) == 25
    assert {(row.sequence_id, row.offset) for row in actual[60:]} == {(None, None)}
    assert {row.rank for row in actual} == {"extra"}


def test_null_ids_do_not_skew_ranking_partitions(spark, fullest_ranges):
    chunks = make_df(spark, [(None, 0, 5)] * 300, "doc_id long, piece int, length long")
    assert len(collect_sequences(pack_chunks(chunks, 10).collect(), 10)) == 150
    assert max(fullest_ranges) < 0.5


def test_empty_input(spark):
    assert (
        build_packing_manifest(make_documents(spark, []), Vocabulary()).collect() == []
    )
