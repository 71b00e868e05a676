"""Command-line interface that runs one corpus job on a folder of datasets and writes Parquet."""

import argparse
from collections.abc import Sequence

from lagoa.llm.chat_template import formatted_conversations
from lagoa.llm.jaccard_join import near_duplicate_documents
from lagoa.llm.katz import language_model_scores
from lagoa.llm.metric_join import near_duplicate_embeddings
from lagoa.llm.mixing import mixed_sources
from lagoa.llm.packing import packed_documents
from lagoa.llm.quality import quality_scores
from lagoa.llm.secret_scan import secret_findings
from lagoa.llm.spot_signatures import fingerprinted_documents
from lagoa.llm.token_counts import token_length_histogram
from lagoa.session import build_session

JOBS = {
    "quality": quality_scores,
    "near-duplicates": near_duplicate_documents,
    "fingerprints": fingerprinted_documents,
    "embeddings": near_duplicate_embeddings,
    "secrets": secret_findings,
    "lm-scores": language_model_scores,
    "token-counts": token_length_histogram,
    "mix": mixed_sources,
    "pack": packed_documents,
    "chats": formatted_conversations,
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"  {name:17}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m lagoa.llm",
        description="Run one corpus job and write its result as Parquet.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other datasets"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args(argv)
    spark = build_session(f"lagoa-{options.job}", {"spark.ui.enabled": "false"})
    JOBS[options.job](spark, options.data_dir).write.parquet(options.output)
