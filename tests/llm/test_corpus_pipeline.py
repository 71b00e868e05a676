import random
from collections import Counter

import corpus_pipeline
from lagoa.sources.workspace import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    apply_random_edits,
    make_df,
    sorted_tuples,
    random_prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(18)
    clean = [random_prose(rng, 100) for _ in range(40)]
    # The corrupted texts and the password are synthetic test data.
    corrupted = [random_prose(rng, 60).replace(" ", "#$% ") for _ in range(20)]
    injected = [
        clean[0],
        apply_random_edits(rng, clean[1], 1),
        f"{random_prose(rng, 80)} password=hunter2x",
    ]
    rows = list(
        enumerate([*clean, *corrupted, *injected, None, "", random_prose(rng, 20_000)])
    )
    rows += [rows[2], (None, random_prose(rng, 50))]
    sources = [
        "small" if i < 10 else None if i == 65 else "web" for i in range(len(rows))
    ]
    labels = [(doc_id, int(not 40 <= doc_id < 60)) for doc_id in range(66)]
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    docs = with_clashing_columns(make_documents(spark, rows, sources))
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        results.append(docs.collect())
    accepted, deduplicated, redacted, mixed, _ = (
        Counter(r.doc_id for r in rows) for rows in results
    )

    assert accepted == Counter([*range(40), *range(60, 66), 2, None])
    assert deduplicated == redacted == Counter([*range(40), *range(62, 66), None])
    [redacted_doc] = set(results[2]) - set(results[1])
    assert redacted_doc.text.endswith(
        " password=[SECRET]"
    ) and redacted_doc.n_chars == len(redacted_doc.text)
    assert set(results[3]) <= set(results[2]) and mixed != redacted
    assert [mixed[doc_id] for doc_id in range(10)] == [3] * 10
    assert Counter(chunk.doc_id for chunk in results[4] if chunk.piece == 0) == mixed
    assert all(len(chunk.ids) == 4 * chunk.length for chunk in results[4])


def test_handles_duplicate_all_null_rows(spark, tmp_path):
    make_df(spark, [(None, None), (None, 0)], LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [(None,) * 5] * 2 + [(None, "word", None, None, None)] * 2
    docs = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    *cleaning_results, mixed, packed = (
        stage(spark, docs, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    assert [sorted_tuples(result) for result in cleaning_results] == [
        sorted_tuples(docs.collect())
    ] * 3
    assert (
        set(mixed) <= set(docs.collect())
        and sum(row.text == "word" for row in mixed) == 2
    )
    assert (
        sorted((row.sequence_id, row.length) for row in packed)
        == [(0, 1)] * 2 + [(0, 2)] * 2
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
