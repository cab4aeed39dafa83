"""Tests that joining bucketed tables matches a regular join and avoids a shuffle."""

from sensorgrid.plans.warehouse import join_series_tables, save_bucketed_table
from tests.support.compare import assert_same_rows


def test_bucketed_tables_join_without_shuffle(spark, tmp_path, capsys):
    series = {}
    for step, source in enumerate(["klimaat", "radiatoren", "ramen"], 1):
        ts_expr = "TIMESTAMP_NTZ '2024-01-01' + id DIV 7 * INTERVAL 10 MINUTES AS ts"
        series[source] = spark.range(0, 3000, step).selectExpr(
            "STRING(id % 7) AS room", ts_expr, f"id AS {source}_x"
        )
        save_bucketed_table(
            series[source], f"joined_{source}", str(tmp_path / source), 5
        )
    joined = join_series_tables(spark, "joined", list(series))
    joined.explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
    assert len(list(tmp_path.glob("*/*.parquet"))) == 3 * 5
    expected = (
        series["klimaat"]
        .join(series["radiatoren"], ["room", "ts"])
        .join(series["ramen"], ["room", "ts"])
    )
    assert_same_rows(joined, expected.toArrow())
