"""Tests for the corpus CLI. All chat turns are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from lagoa.llm.cli import JOBS, main
from tests.llm.corpora import make_documents, make_df


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n  {name} " in help_text for name in JOBS)


def test_chats_are_written_with_their_loss_spans(spark, tmp_path):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", "ok?")]
    chat_log = make_df(spark, rows, "conv_id long, turn long, role string, text string")
    chat_log.write.parquet(f"{tmp_path}/conversations.parquet")
    main(["chats", str(tmp_path), f"{tmp_path}/out"])
    [chat] = spark.read.parquet(f"{tmp_path}/out").collect()
    assert chat.formatted.startswith("<|im_start|>user\nok?<|im_end|>\n")
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["yes"]


def test_fingerprints_are_written_with_their_component_ids(spark, tmp_path):
    texts = ["The red fox is quick.", "the red fox, is quick", "A slow dog was here"]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    main(["fingerprints", str(tmp_path), f"{tmp_path}/out"])
    actual = sorted(spark.read.parquet(f"{tmp_path}/out").collect())
    assert [row.component_id for row in actual] == [0, 0, 2]
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint


def test_existing_output_is_not_overwritten(spark, tmp_path):
    path = f"{tmp_path}/documents.parquet"
    make_documents(spark, ["plain"]).write.parquet(path)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["secrets", str(tmp_path), path])
    assert spark.read.parquet(path).first().text == "plain"
