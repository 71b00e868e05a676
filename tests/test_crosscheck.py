"""Check each SQL-expressible job against its reference SQL on sample, edge-case and empty data."""

import pytest

from lagoa.analytics import (
    census,
    competition,
    growth,
    irregularities,
    lookalikes,
    ownership,
    speeds,
)
from lagoa.plans import (
    audits,
    bronze,
    conformed,
    deliveries,
    gold,
    master_data,
    quality,
    sales,
    silver,
)
from lagoa.serving import catalog, reports, requests
from lagoa.streaming import feed
from tests.odd_data import write_datasets, write_edge_case_datasets
from tests.support import assert_matches_crosscheck, database

JOBS = [
    bronze.landing_file_selection,
    bronze.landing_file_copies,
    silver.silver_load,
    silver.silver_validation,
    silver.speed_thousands_repair,
    silver.overwrite_with_new_schema,
    gold.dim_tempo,
    gold.dim_geo,
    gold.dim_empresa,
    gold.dim_tecnologia,
    gold.fact_groups,
    gold.fato_acessos,
    gold.fato_acessos_unique,
    conformed.gold_conformed_star,
    sales.star_from_spec,
    quality.silver_cast_losses,
    quality.repeated_report_lines,
    quality.column_profile,
    audits.dimension_key_conflicts,
    audits.fact_orphans,
    audits.layer_reconciliation,
    audits.fact_join_steps,
    deliveries.silver_upsert,
    deliveries.silver_restatement,
    deliveries.restatement_changes,
    master_data.dim_empresa_current,
    master_data.dim_empresa_history,
    master_data.dim_geo_canonical,
    master_data.accesses_by_owner,
    master_data.provider_id_repairs,
    catalog.serve_list_tables,
    reports.sql_star_join,
    reports.sql_semi_anti,
    reports.sql_filter_case,
    reports.sql_group_having,
    reports.sql_subqueries,
    reports.sql_topk,
    reports.sql_outer_join,
    reports.sql_rollup,
    reports.sql_cube,
    reports.sql_rank_providers,
    reports.sql_mom_growth,
    reports.sql_set_ops,
    reports.sql_pivot,
    reports.sql_scalars,
    reports.sql_array,
    reports.sql_json,
    reports.sql_cross_join,
    reports.sql_range_join,
    reports.sql_asof,
    requests.serve_result_json,
    feed.stream_silver_append,
    feed.stream_totals_upsert,
    feed.stream_daily_windows,
    feed.stream_revision_alerts,
    feed.stream_new_dimension_members,
    census.approx_heavy_providers,
    competition.market_concentration,
    competition.market_leader_changes,
    growth.growth_decomposition,
    growth.market_entry_cohorts,
    growth.fibre_transition,
    growth.access_trend,
    irregularities.reporting_gaps,
    irregularities.access_anomalies,
    irregularities.outstanding_reports,
    lookalikes.approx_similar_footprints,
    ownership.economic_group_components,
    ownership.group_succession_chains,
    ownership.provider_centrality,
    speeds.weighted_speed_percentiles,
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    folder = tmp_path_factory.mktemp(request.param)
    return (
        write_edge_case_datasets(folder)
        if request.param == "odd"
        else write_datasets(folder, {})
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_crosscheck(job(spark, data_dir), database(data_dir), job.__name__)
