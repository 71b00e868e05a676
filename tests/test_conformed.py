"""Tests for the conformed star schema, whose totals reconcile with silver."""

import pytest

from lagoa.plans.conformed import (
    BrokenStar,
    read_denormalized_fact,
    load_conformed_star,
    verify_conformed_star,
)
from tests.support import assert_same_rows, make_line, make_silver_df


def test_facts_match_one_member_per_dimension_and_integrity_violations_raise(
    spark, lake
):
    lines = [
        make_line(mes=1, acessos=1),
        make_line(mes=1, acessos=2, municipio="Vila Z"),
        make_line(mes=2, acessos=4, grupo_economico="NOVO"),
        make_line(mes=13, acessos=8),
        make_line(mes=13, acessos=16, cnpj="2"),
        make_line(mes=2, acessos=32, cnpj=None, codigo_ibge=None),
    ]
    silver_df = lake.silver().overwrite(make_silver_df(spark, lines)).read()
    load_conformed_star(lake, silver_df)
    municipality = make_line()["municipio"]
    assert_same_rows(
        read_denormalized_fact(lake).select(
            "sk_tempo", "municipio", "version_no", "total_acessos"
        ),
        [
            (202401, municipality, 1, 3),
            (202402, municipality, 2, 4),
            (None, municipality, None, 24),
            (202402, None, None, 32),
        ],
    )
    with pytest.raises(BrokenStar, match="in silver"):
        verify_conformed_star(lake, silver_df.filter("acessos > 1"))
    geo_table = lake.gold("conformed_geo")
    geo_table.append(geo_table.read())
    with pytest.raises(BrokenStar, match="geo_key .* has 2 members"):
        verify_conformed_star(lake, silver_df)
