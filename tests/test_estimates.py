"""Tests for estimates and models: accuracy on held-out months and absence of data leakage."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lagoa.analytics import census, exit_risk, forecast, lookalikes, segments, speeds
from lagoa.crosscheck import build_duckdb_statement
from lagoa.model import ACCESS_MEDIA
from lagoa.plans.silver import read_silver_rows
from tests.odd_data import write_datasets, write_edge_case_datasets
from tests.support import (
    assert_same_rows,
    database,
    edit_distance,
    make_line,
    make_silver_df,
)

OFFER_COLUMNS = "cnpj, tecnologia, meio_de_acesso, faixa_velocidade, tipo_produto"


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


def query_duckdb(data_dir, query):
    """Run a DuckDB query over the views `silver` and `dated`."""
    connection = database(data_dir)
    connection.execute(f"CREATE VIEW silver AS {build_duckdb_statement('silver_load')}")
    connection.execute(f"CREATE VIEW dated AS {build_duckdb_statement('dated_rows')}")
    return connection.sql(query).fetchall()


def perturb_future_months(silver_df, last_known_month):
    """Drop some providers and scale values in months after `last_known_month`, then repartition."""
    is_future = (F.col("ano") * 100 + F.col("mes") > last_known_month) & F.col(
        "mes"
    ).between(1, 12)
    perturbed_columns = {
        name: F.when(is_future, F.col(name) * 3).otherwise(F.col(name))
        for name in ("acessos", "velocidade")
    }
    should_drop = (is_future & F.col("cnpj").endswith("0")).eqNullSafe(True)
    return silver_df.filter(~should_drop).withColumns(perturbed_columns).repartition(5)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT uf, ano, mes, count(DISTINCT cnpj), count(DISTINCT (cnpj, codigo_ibge))
        FROM dated WHERE uf IS NOT NULL AND cnpj IS NOT NULL AND codigo_ibge IS NOT NULL
        GROUP BY uf, ROLLUP (ano, mes)""",
    )
    estimates = census.approx_distinct_providers(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    assert {row[:3]: row[3:] for row in estimates} == {
        row[:3]: pytest.approx(row[3:], rel=0.05) for row in exact
    }


def test_speed_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = "SELECT ano, meio_de_acesso, list(velocidade) FROM silver WHERE velocidade IS NOT NULL"
    groups = {
        row[:2]: np.array(row[2])
        for row in query_duckdb(data_dir, f"{query} GROUP BY ALL")
    }
    estimates = speeds.approx_speed_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates], [(*key, len(v)) for key, v in groups.items()]
    )
    for row, (name, quantile) in itertools.product(
        estimates, speeds.SPEED_QUANTILES.items()
    ):
        values = groups[row[:2]]
        assert row[name] in values
        assert np.mean(values < row[name]) - 0.005 <= quantile
        assert np.mean(values <= row[name]) + 0.005 >= quantile


def test_name_matches_equal_brute_force_comparison(spark, data_dir):
    rows = query_duckdb(
        data_dir, "SELECT DISTINCT cnpj, empresa FROM silver WHERE cnpj IS NOT NULL"
    )
    names = {
        (cnpj, name.lower().strip(" "))
        for cnpj, name in rows
        if name and name.strip(" ")
    }
    distances_by_pair = defaultdict(list)
    for (cnpj_a, name_a), (cnpj_b, name_b) in itertools.combinations(sorted(names), 2):
        if cnpj_a != cnpj_b and (distance := edit_distance(name_a, name_b)) <= 2:
            distances_by_pair[cnpj_a, cnpj_b].append(distance)
    expected = [
        (*pair, min(distances)) for pair, distances in distances_by_pair.items()
    ]
    assert_same_rows(lookalikes.provider_name_matches(spark, data_dir), expected)


def test_forecasts_cover_municipalities_active_at_origin(spark, data_dir):
    totals = query_duckdb(
        data_dir,
        """SELECT codigo_ibge, sk_tempo, sum(acessos) FROM dated
        WHERE acessos > 0 AND codigo_ibge IS NOT NULL GROUP BY ALL""",
    )
    actuals = {(municipality, month): total for municipality, month, total in totals}
    expected = [
        (municipality, month, actuals.get((municipality, month)))
        for municipality, observed_month in actuals
        if observed_month == 202506
        for month in range(202507, 202513)
    ]
    forecasts = forecast.access_forecast(spark, data_dir).collect()
    assert_same_rows(
        [(row.codigo_ibge, row.sk_tempo, row.actual) for row in forecasts], expected
    )
    assert all(0 <= row.forecast < float("inf") for row in forecasts)


@pytest.mark.parametrize("origin", [202406, 202412, 202506])
def test_forecasts_outperform_naive_baseline(spark, sample_dir, origin):
    query = f"SELECT codigo_ibge, sum(acessos) FROM dated WHERE acessos > 0 AND sk_tempo = {origin}"
    baseline = dict(query_duckdb(sample_dir, f"{query} GROUP BY ALL"))
    rows = (
        forecast.forecast_accesses(read_silver_rows(spark, sample_dir), origin)
        .dropna()
        .collect()
    )
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error < 0.9 * sum(
        abs(baseline[row.codigo_ibge] - row.actual) for row in rows
    )


def test_forecast_is_robust_to_tenfold_outlier(spark):
    lines = [
        make_line(ano=2025, mes=mes, acessos=1000 if mes == 5 else 100)
        for mes in range(1, 7)
    ]
    rows = forecast.forecast_accesses(make_silver_df(spark, lines)).collect()
    assert [row.forecast for row in rows] == pytest.approx([100] * 6)


def test_scores_exit_risk_for_every_active_operation(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT cnpj, codigo_ibge, NOT bool_or(sk_tempo IN (202510, 202511, 202512)) FROM dated
        WHERE acessos > 0 AND cnpj IS NOT NULL AND codigo_ibge IS NOT NULL
        GROUP BY cnpj, codigo_ibge HAVING bool_or(sk_tempo = 202506)""",
    )
    actual = exit_risk.market_exit_risk(spark, data_dir).collect()
    assert_same_rows(
        [(row.cnpj, row.codigo_ibge, row.exited) for row in actual], expected
    )
    assert all(0 <= row.risk <= 1 for row in actual)


@pytest.mark.parametrize("month", [202412, 202506])
def test_exit_risk_meets_auc_threshold(spark, sample_dir, month):
    rows = exit_risk.exit_risks(read_silver_rows(spark, sample_dir), month).collect()
    positive_scores = np.array([row.risk for row in rows if row.exited])
    negative_scores = np.array([row.risk for row in rows if not row.exited])
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.75


def test_mixes_match_access_media_shares(spark, data_dir):
    shares = ", ".join(
        f"sum(if(meio_de_acesso = '{name}', acessos, 0)) / sum(acessos)"
        for name in ACCESS_MEDIA
    )
    expected = query_duckdb(
        data_dir,
        f"""SELECT codigo_ibge, [{shares}] FROM silver
        WHERE acessos > 0 AND codigo_ibge IS NOT NULL AND meio_de_acesso IN {ACCESS_MEDIA}
        GROUP BY codigo_ibge""",
    )
    actual = segments.municipality_segments(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in actual], expected)
    assert {row.segment for row in actual} <= set(range(5))


def test_segments_are_compact_and_converged(spark, sample_dir):
    rows = segments.municipality_segments(spark, sample_dir).collect()
    mixes = np.array([row.mix for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [mixes[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((mixes[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((mixes - centroids[labels]) ** 2).sum() <= 0.4 * (
        (mixes - mixes.mean(axis=0)) ** 2
    ).sum()


def test_equal_mixes_share_a_segment(spark):
    silver_df = make_silver_df(
        spark, [make_line(codigo_ibge=n, acessos=n) for n in range(1, 9)]
    )
    assert segments.media_segments(silver_df).select("segment").distinct().count() == 1


def test_imputes_speed_for_every_offer(spark, data_dir):
    missing_sql = "count(*) - count(*) FILTER (velocidade > 0)"
    expected = query_duckdb(
        data_dir, f"SELECT {OFFER_COLUMNS}, {missing_sql} FROM silver GROUP BY ALL"
    )
    actual = speeds.speed_imputation(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(0 < row.predicted_speed < float("inf") for row in actual)


def test_imputed_speeds_outperform_median_baseline_on_held_out_year(spark, sample_dir):
    predicted = {
        row[:5]: row[-1] for row in speeds.speed_imputation(spark, sample_dir).collect()
    }
    observed_sql = "FROM silver WHERE velocidade > 0"
    [(median,)] = query_duckdb(
        sample_dir, f"SELECT median(velocidade) {observed_sql} AND ano <= 2024"
    )
    held_out = query_duckdb(
        sample_dir, f"SELECT {OFFER_COLUMNS}, velocidade {observed_sql} AND ano = 2025"
    )
    error = np.abs(np.log([predicted[row[:5]] / row[5] for row in held_out])).mean()
    assert error <= 0.6 * np.abs(np.log([median / row[5] for row in held_out])).mean()


def test_predicted_speed_is_null_without_training_data(spark):
    [offer] = speeds.typical_speeds(
        make_silver_df(spark, [make_line(ano=2025)])
    ).collect()
    assert offer.predicted_speed is None


@pytest.mark.parametrize(
    ("model", "last_known_month", "outcome"),
    [
        (forecast.forecast_accesses, 202506, "actual"),
        (exit_risk.exit_risks, 202506, "exited"),
        (speeds.typical_speeds, 202412, "missing_rows"),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, sample_dir, model, last_known_month, outcome
):
    silver_df = read_silver_rows(spark, sample_dir)
    predictions = set(model(silver_df).drop(outcome).collect())
    perturbed_predictions = set(
        model(perturb_future_months(silver_df, last_known_month))
        .drop(outcome)
        .collect()
    )
    assert len(perturbed_predictions) > 400
    assert perturbed_predictions <= predictions
