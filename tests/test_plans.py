"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from airshed.plans import ingest, quality, scoring

from .conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    p = plan(scoring.convert_units(spark, data_dir("sf0.001")))
    schema = re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", p).group(1)
    assert "temperature_2m" not in schema and "uv_index" not in schema
    assert "pm2_5" in schema and "ozone" in schema


def test_current_aqi_combines_map_side(spark):
    p = plan(scoring.station_current_aqi(spark, data_dir("sf0.001")))
    assert "partial_max" in p
    assert "Window" not in p


def test_latest_rows_limits_before_the_shuffle(spark):
    p = plan(quality.latest_rows(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p


def test_feed_decoding_shuffles_only_to_deduplicate(spark):
    p = plan(ingest.join_feeds(spark, data_dir("sf0.001")))
    assert p.count("Exchange hashpartitioning") == 1
    assert p.count("from_json") <= 2


def test_scoring_uses_no_python(spark):
    p = plan(scoring.daily_aqi_summary(spark, data_dir("sf0.001")))
    assert "Python" not in p
