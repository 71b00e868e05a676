"""Tests for the star schema loader and its handling of null, duplicate and colliding join keys."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lagoa.operators.star import Dimension, InvalidStar, Star, write_star
from lagoa.plans import audits
from lagoa.plans.gold import access_star
from lagoa.plans.silver import INVALID_ROWS, load_silver
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    database,
    make_df,
    make_line,
    make_silver_df,
    fetch_crosscheck_rows,
    to_tuples,
)

SHOPS_STAR = Star(
    name="sales",
    dimensions=[
        Dimension("shops", "code", ["shop"], ["shop"], {"code": "upper(shop)"})
    ],
    grain=["shop"],
    columns=["code"],
    measures={"sold": "sum(units)"},
)


@pytest.fixture
def sales(spark):
    return make_df(
        spark, [("a", 1), ("a", 2), ("A", 4), (None, 8)], "shop string, units int"
    )


def fact_totals(spark, lines, unique):
    star = access_star()
    silver_df = make_silver_df(spark, lines)
    fact_df = star.fact(silver_df, star.members(silver_df), unique)
    return sorted(row.total_acessos for row in fact_df.collect())


def test_star_definition_accepts_sql_expressions(lake, sales):
    assert_same_rows(
        write_star(SHOPS_STAR, sales, lake.gold).read(), [("A", 3), ("A", 4)] * 2
    )
    assert_same_rows(lake.gold("shops").read(), [("a", "A"), ("A", "A")])


@pytest.mark.parametrize(
    "change",
    [
        {"grain": ["shop", "colour"]},
        {"columns": ["colour"]},
        {"measures": {"sold": "sum(colour)"}},
        {"dimensions": [Dimension("shops", "colour", ["shop"])]},
        {"dimensions": [Dimension("shops", "shop", ["shop", "colour"])]},
    ],
)
def test_missing_column_raises_before_any_write(lake, sales, change):
    with pytest.raises(InvalidStar, match="colour"):
        write_star(replace(SHOPS_STAR, **change), sales, lake.gold)
    assert not Path(lake.root).exists()


def test_dimension_key_must_be_derivable_from_grain(lake, sales):
    with pytest.raises(InvalidStar, match="shop"):
        write_star(replace(SHOPS_STAR, grain=["units"]), sales, lake.gold)


def test_grouping_includes_grain_columns_omitted_from_output(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    rows = [("s", *pair, tags, 1) for pair in pairs for tags in ([1, None], [None, 1])]
    df = make_df(
        spark, rows * 2, "shop string, x string, y string, tags array<int>, units int"
    )
    star = replace(SHOPS_STAR, grain=["shop", "x", "y", "tags"])
    assert to_tuples(star.groups(df)) == [("S", 2)] * len(rows)


def test_renamed_provider_duplicates_fact_rows_unless_unique_is_set(spark):
    lines = [make_line(acessos=1), make_line(acessos=2, mes=2, empresa="Novo Nome")]
    assert fact_totals(spark, lines, unique=False) == [1, 1, 2, 2]
    assert fact_totals(spark, lines, unique=True) == [1, 2]


def test_group_with_null_key_is_dropped_unless_hash_matches_dimension_row(spark):
    lines = [
        make_line(acessos=1, faixa_velocidade=None),
        make_line(
            acessos=2, tecnologia=None, meio_de_acesso="FTTH", faixa_velocidade="Fibra"
        ),
        make_line(acessos=3, tecnologia=None),
        make_line(acessos=4, cnpj=None),
        make_line(acessos=5, mes=-1),
        make_line(acessos=6, codigo_ibge="9000002", uf=None),
        make_line(acessos=7, uf=None),
    ]
    assert fact_totals(spark, lines, unique=True) == [1, 2, 7]


def test_strict_load_routes_each_row_to_silver_or_quarantine(spark, lake):
    lines = [
        make_line(velocidade="1.024,5"),
        make_line(mes=13, uf="ce"),
        make_line(acessos=None),
    ]
    silver = load_silver(
        lake, make_bronze_df(spark, lines), thousands_separator=".", strict=True
    )
    assert to_tuples(silver.read().select("mes", "velocidade", "regiao")) == [
        (1, 1024.5, "Nordeste")
    ]
    quarantined_df = lake.quarantine(INVALID_ROWS).read().select("mes", "broken_rules")
    assert_same_rows(quarantined_df, [("13", ["mes", "uf"]), ("1", ["acessos"])])


def test_safe_keys_are_distinct_when_32_bit_hashes_collide(spark, sample_dir):
    key_rows = audits.tecnologia_safe_key(spark, sample_dir).collect()
    hash_rows = fetch_crosscheck_rows(database(sample_dir), "technology_hashes")
    hashes = [row[-1] for row in hash_rows]
    assert_same_rows(
        [row[:-1] for row in key_rows],
        [(*row, hashes.count(row[-1])) for row in hash_rows],
    )
    assert len({row.safe_key for row in key_rows}) == len(key_rows) > len(set(hashes))


def test_safe_key_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(
        audits, "safe_hash_key", lambda name, *_: F.length(name).cast("bigint")
    )
    bronze_df = make_bronze_df(
        spark, [make_line(tecnologia="FTTH"), make_line(tecnologia="VSAT")]
    )
    with pytest.raises(Exception, match="two technologies share the key 4"):
        audits.technology_keys(bronze_df).collect()
