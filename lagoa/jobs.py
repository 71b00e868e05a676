"""Registries of the reports and streaming jobs that can be run by name on an existing lake."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lagoa.analytics import (
    census,
    competition,
    exit_risk,
    forecast,
    growth,
    irregularities,
    lookalikes,
    ownership,
    segments,
    speeds,
)
from lagoa.operators.profile import profile_text_columns
from lagoa.operators.star import read_dimensions
from lagoa.plans import audits, extract, master_data, quality
from lagoa.plans.bronze import rejected_files
from lagoa.plans.gold import access_star
from lagoa.plans.lake import Lake, drop_internal_columns
from lagoa.plans.load import table_schemas
from lagoa.plans.reload import silver_by_file
from lagoa.serving import reports
from lagoa.serving.catalog import Catalog
from lagoa.sources.datasets import FEED_SCHEMA, FILE_SCHEMA
from lagoa.streaming import feed, files
from lagoa.streaming.runtime import read_parquet_stream

Report = Callable[[Lake], DataFrame]
Stream = Callable[[Lake, str, str | None], StreamingQuery]

_BRONZE_ANALYSES = (quality.cast_losses, profile_text_columns, audits.technology_keys)

_SILVER_ANALYSES = (
    quality.repeated_plans,
    master_data.latest_versions,
    master_data.provider_history,
    master_data.miswritten_ids,
    master_data.canonical_geography,
    reports.coverage_grid,
    census.heavy_providers,
    competition.concentration,
    competition.leader_spells,
    growth.decompose_growth,
    growth.entry_cohorts,
    growth.fibre_progress,
    growth.trend_lines,
    irregularities.skipped_months,
    irregularities.anomalies,
    speeds.subscribed_speeds,
    speeds.offered_speeds,
    speeds.typical_speeds,
    ownership.corporate_families,
    ownership.succession_chains,
    ownership.centrality,
    lookalikes.similar_names,
    lookalikes.similar_footprints,
    forecast.forecast_accesses,
    exit_risk.exit_risks,
    segments.media_segments,
)

_STAR_AUDITS = (
    audits.key_conflicts,
    audits.orphans,
    audits.reconcile,
    audits.join_steps,
)


def get_report_registry() -> dict[str, Report]:
    """Return all audits, analyses and standard SQL reports, keyed by name."""
    return {
        "schemas": table_schemas,
        "rejected_files": rejected_files,
        "unreadable_archives": extract.unreadable_archives,
        "unlandable_members": extract.unlandable_members,
        "archive_yields": _archive_yields,
        "silver_by_file": silver_by_file,
        "distinct_counts": partial(_on_silver, _distinct_counts),
        "totals_by_owner": partial(_on_silver, _totals_by_owner),
        "bands_by_range": partial(_on_silver, _bands_by_range),
        **{
            analysis.__name__: partial(_on_bronze, analysis)
            for analysis in _BRONZE_ANALYSES
        },
        **{
            analysis.__name__: partial(_on_silver, analysis)
            for analysis in _SILVER_ANALYSES
        },
        **{audit.__name__: partial(_on_star, audit) for audit in _STAR_AUDITS},
        **{name: partial(_in_sql, name) for name in reports.lake_statement_names()},
    }


def get_stream_registry() -> dict[str, Stream]:
    """Return all streaming jobs by name. Each takes a lake, source folder and trigger interval."""
    return {
        "landing": files.follow_landing,
        "files": partial(_on_inbox, files.append_files, FILE_SCHEMA),
        "lines": partial(_on_inbox, feed.append_lines, FEED_SCHEMA),
        "totals": partial(_on_inbox, feed.track_totals, FEED_SCHEMA),
        "days": partial(_on_inbox, feed.monitor_days, FEED_SCHEMA),
        "providers": partial(_on_inbox, feed.extend_providers, FEED_SCHEMA),
        "revisions": partial(_on_inbox, feed.watch_revisions, FEED_SCHEMA),
    }


def _on_inbox(
    stream: Callable, schema: str, lake: Lake, folder: str, interval: str | None
) -> StreamingQuery:
    return stream(lake, read_parquet_stream(lake.spark, folder, schema), interval)


def _archive_yields(lake: Lake) -> DataFrame:
    return extract.archive_yields(lake.control(extract.ARCHIVE_MEMBERS).read())


def _on_bronze(analysis: Callable, lake: Lake) -> DataFrame:
    return analysis(drop_internal_columns(lake.bronze().read()))


def _on_silver(analysis: Callable, lake: Lake) -> DataFrame:
    return analysis(lake.silver().read())


def _on_star(audit: Callable, lake: Lake) -> DataFrame:
    star = access_star()
    return audit(star, lake.silver().read(), read_dimensions(star, lake.gold))


def _in_sql(name: str, lake: Lake) -> DataFrame:
    gold = Catalog(lake.spark, lake.gold_folder).tables
    return reports.run_report(
        lake.spark, name, gold | reports.build_silver_views(lake.silver().read())
    )


def _distinct_counts(silver: DataFrame) -> DataFrame:
    sketch_table = Lake.scratch(silver.sparkSession).control(census.PROVIDER_SKETCHES)
    return census.distinct_counts(census.write_sketches(sketch_table, silver))


def _totals_by_owner(silver: DataFrame) -> DataFrame:
    return master_data.totals_by_owner(silver, master_data.provider_history(silver))


def _bands_by_range(silver: DataFrame) -> DataFrame:
    return reports.bands_by_range(silver, silver.sparkSession.sql(reports.SPEED_RANGES))
