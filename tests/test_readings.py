"""Tolerance-band operators over nested station readings."""

import math

from pyspark.sql import functions as F

from kestrel.operators import readings
from kestrel.sources.tables import STATIONS, read_table

# Made up for the test.
SAMPLE = [
    (1, "Eastmoor", [(15.5, 3), (13.9, 4), (16.0, 5), (14.0, 6), (-7.25, 7)]),
    (2, "Highbank", [(40.0, 12), (15.0, 13)]),
    (3, "Lowbank", [(0.0, 1)]),
]


def stations(spark, rows):
    return spark.createDataFrame(rows, STATIONS)


def test_band_count_and_report_line(spark):
    report = readings.band_report(stations(spark, SAMPLE), 15.0, 1.0).first()
    assert report["matched"] == 4
    assert report["line"] == "Temperature: 15.0, Count: 4"


def test_band_values_keep_order_and_give_empty_lists(spark):
    got = {r.station_id: r.matches for r in readings.band_values_by_station(stations(spark, SAMPLE)).collect()}
    assert got == {1: [15.5, 16.0, 14.0], 2: [15.0], 3: []}


def test_edge_cases(spark):
    rows = [
        (1, None, None),
        (2, "a", []),
        (3, "b", [(float("nan"), 1), (None, 2), (14.0, None), (14.0, 3)]),
        (4, "c", [(0.1, 0)]),
    ]
    df = stations(spark, rows)
    assert readings.band_count(df, 15.0, 1.0).first()["matched"] == 2
    assert readings.band_count(df, 1.1, 1.0).first()["matched"] == 0
    assert readings.band_count(stations(spark, []), 15.0, 1.0).first()["matched"] == 0
    counts = {r.station_id: r.readings for r in readings.reading_counts(df).collect()}
    assert counts == {1: None, 2: 0, 3: 4, 4: 1}
    values = {r.station_id: r.matches for r in readings.band_values_by_station(df).collect()}
    assert values[1] == [] and values[2] == [] and values[3] == [14.0, 14.0]


def test_flat_readings_positions(spark):
    flat = readings.readings_flat(stations(spark, SAMPLE)).where(F.col("station_id") == 2).orderBy("pos").collect()
    assert [(r.pos, r.temperature, r.time) for r in flat] == [(0, 40.0, 12), (1, 15.0, 13)]


def test_target_sweep_equals_brute_force(spark, small_dir):
    df = read_table(spark, small_dir, "stations")
    got = {r.target: r.matched for r in readings.band_counts_by_target(df).collect()}
    temps = [m.temperature for r in df.collect() for m in (r.measurements or []) if m.temperature is not None]
    targets = readings.target_grid(-10.0, 35.0, 0.5)
    assert len(targets) == 91
    for t in targets:
        expected = sum(1 for x in temps if not math.isnan(x) and t - 1.0 <= x <= t + 1.0)
        assert got[t] == expected, t


def test_band_filter_is_a_plain_filter_on_exploded_rows(spark, small_dir):
    plan = readings.band_readings(read_table(spark, small_dir, "stations"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_infinite_readings_and_null_lists_without_ansi_mode(spark):
    df = stations(spark, [(1, "a", [(float("inf"), 1), (float("-inf"), 2), (1e300, 3), (15.0, 4)]), (2, "a", None)])
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert readings.band_report(df).first()["matched"] == 1
            assert readings.band_counts_by_city(df).first()["matched"] == 1
            counts = {r.target: r.matched for r in readings.band_counts_by_target(df).collect()}
            assert {t for t, n in counts.items() if n} == {14.0, 14.5, 15.0, 15.5, 16.0}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
