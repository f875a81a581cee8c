"""Hand-derived cases for fills, lags, splits, grids and metrics, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from airshed.functions.cleaning import fill_from_left
from airshed.operators import grid
from airshed.operators.sequence import forward_fill_strict
from airshed.schemas import MEASURES

T0 = dt.datetime(2024, 1, 1, 0, 0)


def obs_rows(n, station="s1", pm25=10.0, missing_aqi_at=None, start=T0):
    """n hourly readings with every measure present; PM2.5 varies so AQI varies."""
    rows = []
    for i in range(n):
        vals = {m: 1.0 for m in MEASURES}
        vals["pm2_5"] = pm25 + i * 0.1
        vals["pm10"] = 5.0
        vals.update({"carbon_monoxide": 100.0, "nitrogen_dioxide": 10.0, "sulphur_dioxide": 5.0, "ozone": 20.0})
        if missing_aqi_at is not None and i + 1 == missing_aqi_at:
            vals.update({k: None for k in ("pm2_5", "pm10", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone")})
        rows.append((station, start + dt.timedelta(hours=i), *[vals[m] for m in MEASURES]))
    return rows


def test_lags_are_exact_across_blocks(spark):
    """Small blocks force context rows across block boundaries; lags must not change."""
    from airshed.operators.sequence import day_bucket, positions, row_lags

    rows = [("s", T0 + dt.timedelta(minutes=7 * i), float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "station_id string, datetime timestamp_ntz, v double")
    pos = positions(df, ["station_id"], [F.col("datetime")], day_bucket("datetime"))
    small = {r.v: r for r in row_lags(pos, ["station_id"], "_pos", "v", 24, "lag_", block_rows=32).collect()}
    for v, r in small.items():
        for i in (1, 5, 24):
            want = v - i if v - i >= 0 else None
            assert getattr(r, f"lag_{i}") == want


def test_forward_fill_strictly_earlier(spark):
    rows = [
        ("s", T0, None),
        ("s", T0 + dt.timedelta(hours=1), 1.0),
        ("s", T0 + dt.timedelta(hours=2), None),
        ("s", T0 + dt.timedelta(hours=3), 3.0),
        ("s", T0 + dt.timedelta(days=3), float("nan")),
        ("s", T0 + dt.timedelta(days=3), 7.0),
        ("t", T0 + dt.timedelta(hours=2), None),
    ]
    df = spark.createDataFrame(rows, "station_id string, datetime timestamp_ntz, v double")
    got = sorted(
        (r.station_id, r.datetime, r.v)
        for r in forward_fill_strict(df, ["station_id"], "datetime", ["v"], target_rows=2).collect()
    )
    values = [v for _, _, v in got]
    assert values[:4] == [None, 1.0, 1.0, 3.0]
    assert sorted(values[4:6]) == [3.0, 7.0]
    assert values[6] is None


def test_fill_from_left(spark):
    df = spark.createDataFrame([(None, 5.0, None, 7.0)], "a double, b double, c double, d double")
    r = df.select(*fill_from_left(["a", "b", "c", "d"])).first()
    assert tuple(r) == (0.0, 5.0, 5.0, 7.0)


def test_resample_then_interpolate(spark):
    rows = [("s", T0 + dt.timedelta(minutes=10), 10.0), ("s", T0 + dt.timedelta(minutes=50), 20.0), ("s", T0 + dt.timedelta(hours=3), 45.0)]
    df = spark.createDataFrame(rows, "station_id string, datetime timestamp_ntz, v double")
    g = grid.interpolate(grid.complete_grid(grid.hourly_means(df, "station_id", "datetime", ["v"]), "station_id"), "station_id", ["v"])
    assert [r.v for r in g.orderBy("h").collect()] == [15.0, 25.0, 35.0, 45.0]


def test_interpolate_edges(spark):
    rows = [("s", i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])]
    df = spark.createDataFrame(rows, "station_id string, h long, v double")
    got = [r.v for r in grid.interpolate(df, "station_id", ["v"]).orderBy("h").collect()]
    assert got == [None, 1.0, 2.0, 3.0, 3.0]


def test_trailing_mean_needs_full_window(spark):
    rows = [("s", i, v) for i, v in enumerate([15.0, 25.0, 35.0, 45.0])]
    df = spark.createDataFrame(rows, "station_id string, h long, v double")
    got = [r.m for r in grid.trailing_mean(df, "station_id", "v", 3, "m").orderBy("h").collect()]
    assert got == [None, None, 25.0, 35.0]


def test_adaptive_buckets_split_a_dense_station_and_keep_results(spark):
    """A station with many rows gets many narrow buckets; lags and fills are unchanged."""
    from airshed.operators.sequence import positions, row_lags, with_time_buckets

    dense = [("hot", T0 + dt.timedelta(seconds=17 * i), float(i)) for i in range(2000)]
    sparse = [("cold", T0 + dt.timedelta(hours=i), float(i)) for i in range(30)]
    df = spark.createDataFrame(dense + sparse, "station_id string, datetime timestamp_ntz, v double")
    b = with_time_buckets(df, ["station_id"], "datetime", target_rows=100)
    per = {r.station_id: r.n for r in b.groupBy("station_id").agg(F.countDistinct("_tb").alias("n")).collect()}
    assert per["hot"] >= 15 and per["cold"] == 1
    assert b.groupBy("station_id", "_tb").count().agg(F.max("count")).first()[0] <= 200
    pos = positions(b, ["station_id"], [F.col("datetime")], F.col("_tb"))
    lagged = {(r.station_id, r.v): r for r in row_lags(pos, ["station_id"], "_pos", "v", 3, "lag_", block_rows=64).collect()}
    for (st, v), r in lagged.items():
        assert r._pos == int(v)
        assert r.lag_3 == (v - 3 if v >= 3 else None)
    rows = [("hot", T0 + dt.timedelta(seconds=17 * i), None if i % 5 else float(i)) for i in range(500)]
    fdf = spark.createDataFrame(rows, "station_id string, datetime timestamp_ntz, v double")
    filled = forward_fill_strict(fdf, ["station_id"], "datetime", ["v"], target_rows=7)
    for r in filled.collect():
        i = int(round((r.datetime - T0).total_seconds() / 17))
        assert r.v == float(i - i % 5)


def test_rows_are_never_shuffled_by_station_alone(spark, capsys):
    """Per-station numbers are broadcast, so a dense station's rows never meet in one task."""
    from airshed.operators.sequence import key_counts, with_time_buckets

    df = spark.createDataFrame([("a", T0, 1.0)], "station_id string, datetime timestamp_ntz, v double")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with_time_buckets(df, ["station_id"], "datetime").explain()
        df.join(key_counts(df, ["station_id"]), "station_id").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    plans = capsys.readouterr().out
    assert plans.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plans


def test_positions_sort_rows_once(spark, capsys):
    from airshed.operators.sequence import positions

    df = spark.createDataFrame([("a", T0, 1.0)], "station_id string, datetime timestamp_ntz, v double")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        positions(df, ["station_id"], [F.col("datetime")], F.to_date("datetime")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    # The rows once, and the small table of offsets for its window and for the join.
    assert capsys.readouterr().out.count(" Sort [") == 3


def test_numbers_beyond_a_double_are_missing(spark):
    from airshed.functions.cleaning import parse_decimal

    texts = spark.createDataFrame([("1e999",), ("-1e999",), (" 1.5e2 ",), ("NaN",)], "x string")
    assert [r[0] for r in texts.select(parse_decimal("x")).collect()] == [None, None, 150.0, None]
