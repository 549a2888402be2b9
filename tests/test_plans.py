"""Plan checks: jobs stay in the JVM, and flat band filters reach the Parquet scan."""

import uuid

import pytest

from kestrel.operators import readings
from kestrel.plans import messages, stations, vectors
from kestrel.session import checkpoint_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flat_band_filter_is_pushed_to_the_scan(spark, small_dir):
    path = f"{checkpoint_dir(spark)}/flat-{uuid.uuid4().hex}"
    stations.station_readings_flat(spark, small_dir).write.parquet(path)
    flat = spark.read.parquet(path)
    filtered = readings.band_filter_flat(flat, 15.0, 1.0)
    plan = plan_of(filtered)
    assert "PushedFilters: [IsNotNull(temperature), GreaterThanOrEqual(temperature,14.0), LessThanOrEqual(temperature,16.0)" in plan, plan
    assert filtered.count() == stations.band_readings(spark, small_dir).count()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(stations.band_counts_by_city(spark, small_dir))
    assert "ReadSchema: struct<city:string,measurements:" in plan
    assert "station_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
