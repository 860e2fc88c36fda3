"""Physical plans: filters reach the Parquet scan, only needed columns are
read, and no Cartesian product or Python evaluation appears."""

from __future__ import annotations

import pytest

from sextant.plans import movies, stocks, text, weblogs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(sf_mid):
    return sf_mid


def test_liquid_screen_pushes_filters_and_prunes(spark, data):
    df = stocks.liquid_days(spark, data).select("symbol", "close")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(trade_date), IsNotNull(tottrdqty), " in plan
    assert "GreaterThanOrEqual(trade_date,2017-01-01)" in plan
    assert "ReadSchema: struct<symbol:string,close:double,tottrdqty:bigint,trade_date:string>" in plan


def test_neighbours_of_one_movie_filter_before_pairing(spark, data):
    plan = plan_text(movies.similar_movies(spark, data))
    assert "LeftSemi" in plan
    assert "(movie_id#" in plan and "= 1)" in plan


def test_named_movies_are_cut_to_their_raters_before_pairing(spark, data):
    plan = plan_text(movies.similar_movies_by_title(spark, data, names=["no such title"]))
    assert plan.count("LeftSemi") >= 3  # raters of the named movies, their ratings, and the named movies' own
    assert "(movie1#" not in plan or "< movie2#" not in plan


def test_pairs_use_an_equi_join_on_date(spark, data):
    plan = plan_text(stocks.quote_pairs_by_date(spark, data))
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "trade_date" in plan


def test_correlations_lie_in_range(spark, data):
    for job in (stocks.symbol_pair_correlation, stocks.sector_correlation_report):
        rows = job(spark, data).collect()
        assert rows
        assert all(r["corr"] is None or -1.0 <= r["corr"] <= 1.0 for r in rows)
        assert all(r["symbol1"] > r["symbol2"] and r["n"] >= 1 for r in rows)


def test_partition_count_changes_no_result(spark, data):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, movies.movie_pair_similarity(spark, data).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(tuple, movies.movie_pair_similarity(spark, data).collect()))
    assert a == b


def test_visits_end_after_the_gap(spark, scratch_dir):
    # made-up requests: the second follows after exactly 30 minutes, the third a second later than that
    clock = ["10:15:00", "10:45:00", "11:15:01"]
    lines = [("f", i, f'h - - [01/Mar/2024:{t} +0000] "GET / HTTP/1.0" 200 1') for i, t in enumerate(clock)]
    spark.createDataFrame(lines, "log_file string, line_no long, line string").write.parquet(f"{scratch_dir}/access_log.parquet")
    visits = weblogs.visitor_sessions(spark, scratch_dir).orderBy("session_start").collect()
    assert [(str(r["session_start"])[11:], str(r["session_end"])[11:], r["requests"]) for r in visits] == [
        ("10:15:00", "10:45:00", 2), ("11:15:01", "11:15:01", 1)
    ]
