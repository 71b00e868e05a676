"""All credentials in this file are fake test values."""

import hashlib
import random
import re

import pytest

from lagoa.llm import randomness
from lagoa.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from lagoa.llm.secret_scan import (
    compute_rejection_cutoffs,
    redact,
    secret_findings,
    with_secrets,
)
from tests.llm.corpora import (
    make_documents,
    sorted_tuples,
    random_prose,
    with_clashing_columns,
)

FAKE_KEY = "q7Zt2LmX9vRb4KcW8nHy3PdF6sJg1TeA"
FAKE_HEX_KEY = "9f3c71e0b85a42d6c1f7e93a0b5d8264"
NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "internationalization_and_localization",
    "src/main/java/org/example/service",
    "12345678901234567890123",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "--------------------------------",
    "getDefaultUserAccountSettings",
]


def reference_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assign_pattern = rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    candidates = [
        (
            "assign",
            [
                m.span()
                for m in re.finditer(assign_pattern, text, re.I | re.A)
                if len(m[2]) >= 6
            ],
            6,
        ),
        ("access", [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text)], 20),
        ("hex", [m.span() for m in re.finditer("[0-9a-f]+", text)], 24),
    ]
    spans = [
        (kind, start, end)
        for kind, matches, min_length in candidates
        for start, end in matches
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_types_match_reference_regexes(spark, tmp_path):
    rng = random.Random(10)
    parts = ["token", "API_KEY", "paſſwd", "toKen", "=", ": ", '"', " ", "😀"]
    parts += ["AKIA", "X7" * 4, FAKE_HEX_KEY[:12]]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1_500)]
    texts += [
        None,
        "",
        f"😀token={FAKE_HEX_KEY}",
        "token=token=abcdef",
        f"{random_prose(rng, 50_000)} {FAKE_HEX_KEY}",
    ]
    with_clashing_columns(make_documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert len(actual) == len(texts)
    for row, text in zip(actual, texts):
        spans = [":".join(map(str, span)) for span in reference_spans(text or "")]
        counts = [
            sum(s.startswith(kind) for s in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("random")
        ] == spans


def test_reports_full_assignment_and_redacts_only_its_value(spark, tmp_path):
    docs = make_documents(spark, [f'é Token = "{FAKE_HEX_KEY}"', "password=short"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert [row.spans for row in actual] == ["assign:2:43,hex:11:43", ""]
    redacted = [row.text for row in sorted(redact(docs, {}).collect())]
    assert redacted == ['é Token = "[SECRET]"', "password=short"]


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [20, 64])
def test_false_rejection_rate_of_random_tokens_is_within_tolerance(encoding, length):
    rng = random.Random(11)
    tokens = ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(1_000)]
    assert sum(randomness_p_value(token) < 0.05 for token in tokens) < 75
    assert infer_encoding("".join(tokens)) == encoding


def test_each_randomness_test_detects_its_target_pattern():
    sequential = list(range(16)) * 4
    alternating = [0, 8, 3, 12, 5, 15, 7, 9] * 8
    assert randomness.symbol_uniformity_test(sequential, 16) > 0.5
    assert randomness.symbol_uniformity_test(alternating, 16) < 1e-4
    assert randomness.serial_correlation_test(sequential, 16) < 1e-4
    assert (
        randomness.runs_test(sequential, 16) < 1e-4
        and randomness.runs_test(alternating, 16) < 1e-4
    )


def test_detects_standalone_keys_without_false_positives(spark):
    rng = random.Random(12)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ENCODINGS.values()
        for length in (24, 32, 40, 64, 100)
        for _ in range(5)
    ]
    words = NON_SECRETS + [
        random_prose(rng, 12).replace(" ", "")[:30] for _ in range(200)
    ]
    tokens = keys + words
    docs = make_documents(
        spark, [f"é see {token}." for token in [*tokens, *[words[-1]] * 500]]
    )
    cutoffs = compute_rejection_cutoffs(docs)
    actual = [row.secrets for row in sorted(with_secrets(docs, cutoffs).collect())]
    full_matches = [
        (6, 6 + len(key)) in [span[1:] for span in spans]
        for key, spans in zip(keys, actual)
    ]
    assert sum(full_matches) >= 0.95 * len(keys)
    assert not any(actual[len(keys) :])

    parts = {part for token in tokens for part in re.split("[-_+/]", token)}
    short_candidates = [token for token in {*tokens, *parts} if 20 <= len(token) < 40]
    p_values = sorted(map(randomness_p_value, short_candidates))
    significant = [
        p for rank, p in enumerate(p_values, 1) if p <= 0.05 * rank / len(p_values)
    ]
    assert cutoffs[0] == significant[-1]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [(1, f'é token="{FAKE_HEX_KEY}" {FAKE_KEY}')] * 2 + [
        (None, FAKE_HEX_KEY),
        (2, None),
        (3, ""),
        (4, "plain"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    redacted = redact(docs, {})
    assert sorted_tuples(redacted.select("doc_id", "text").collect()) == sorted_tuples(
        [(1, 'é token="[SECRET]" [SECRET]')] * 2 + [(None, "[SECRET]"), *rows[3:]]
    )
    assert sorted_tuples(redacted.drop("text").collect()) == sorted_tuples(
        docs.drop("text").collect()
    )


def test_tied_p_values_do_not_skew_ranking_partitions(spark, fullest_ranges):
    separator_lines = ["-" * length for length in range(2_600, 2_900)]
    assert list(
        compute_rejection_cutoffs(make_documents(spark, separator_lines)).values()
    ) == [0]
    assert max(fullest_ranges) < 0.5


def test_empty_input(spark):
    empty_docs = make_documents(spark, [])
    assert (
        compute_rejection_cutoffs(empty_docs) == {}
        and with_secrets(empty_docs, {}).collect() == []
    )
