import pytest

from compare import assert_same
from crease import schemas
from crease.plans import warehouse as wh
from crease.plans.warehouse import Warehouse

TABLES = [
    ("typed_deliveries", wh.TYPED_DELIVERIES_SQL),
    ("typed_matches", wh.TYPED_MATCHES_SQL),
    ("typed_standings", wh.TYPED_STANDINGS_SQL),
    ("venues", wh.VENUES_SQL),
    ("points_table", wh.POINTS_TABLE_SQL),
    ("matches", wh.MATCHES_SQL),
    ("deliveries", wh.DELIVERIES_SQL),
    ("players", wh.PLAYERS_SQL),
    ("player_stats", wh.PLAYER_STATS_SQL),
]


@pytest.mark.parametrize("name,sql", TABLES, ids=[t[0] for t in TABLES])
def test_tables_match_sql_on_odd_rows(spark, odd_root, name, sql):
    w = Warehouse.from_parquet(spark, odd_root)
    assert_same(getattr(w, name), odd_root, sql)


@pytest.mark.parametrize("name,sql", TABLES, ids=[t[0] for t in TABLES])
def test_tables_match_sql_on_small_scale(spark, small_root, name, sql):
    w = Warehouse.from_parquet(spark, small_root)
    assert_same(getattr(w, name), small_root, sql)


def test_output_layouts(spark, small_root):
    w = Warehouse.from_parquet(spark, small_root)
    assert w.venues.columns == schemas.VENUES_COLUMNS
    assert w.points_table.columns == schemas.POINTS_COLUMNS
    assert w.matches.columns == schemas.MATCHES_COLUMNS
    assert w.deliveries.columns == schemas.DELIVERIES_COLUMNS
    assert w.players.columns == schemas.PLAYERS_COLUMNS
    assert w.player_stats.columns == schemas.PLAYER_STATS_COLUMNS
    types = dict(w.player_stats.dtypes)
    assert types["player_id"] == "int" and types["runs_scored"] == "bigint" and types["strike_rate"] == "double"


def test_fallback_venues_match_sql(spark, odd_root):
    from crease.sources.raw import read_parquet_table

    matches = read_parquet_table(spark, odd_root, "matches_raw")
    assert_same(wh.build_venues_from_matches(matches), odd_root, wh.VENUES_FROM_MATCHES_SQL)
