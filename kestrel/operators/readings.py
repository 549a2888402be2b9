"""Station readings: flattening nested measurements and tolerance-band counts.

Stations hold an array of ``(temperature, time)`` readings.  The per-station
operators use higher-order array functions, so a station is processed where
it is read, with no shuffle; only the grouped counts shuffle, and they combine
partial sums map-side (a city holding a tenth of all stations costs nothing
extra).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.bands import in_band

DEFAULT_TARGET = 15.0
DEFAULT_TOLERANCE = 1.0


def _band(target: float, tol: float):
    return lambda m: in_band(m["temperature"], target, tol)


def _empty_like_measurements() -> Column:
    return F.array().cast("array<struct<temperature:double,time:int>>")


def match_count(measurements: Column, target: float = DEFAULT_TARGET, tol: float = DEFAULT_TOLERANCE) -> Column:
    """Number of readings within the band (0 for null or empty lists)."""
    return F.when(measurements.isNull(), 0).otherwise(F.size(F.filter(measurements, _band(target, tol))))


def readings_flat(stations: DataFrame) -> DataFrame:
    """One row per reading: ``station_id, city, pos, temperature, time``."""
    return stations.select(
        "station_id", "city", F.posexplode("measurements").alias("pos", "m")
    ).select("station_id", "city", F.col("pos").cast("int"), "m.temperature", "m.time")


def station_temperatures(stations: DataFrame) -> DataFrame:
    """Each station's temperatures in recorded order (null list stays null)."""
    return stations.select("station_id", F.transform("measurements", lambda m: m["temperature"]).alias("temperatures"))


def band_readings(stations: DataFrame, target: float = DEFAULT_TARGET, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    flat = stations.select("station_id", F.posexplode("measurements").alias("pos", "m"))
    return flat.where(in_band(F.col("m.temperature"), target, tol)).select(
        "station_id", F.col("pos").cast("int"), "m.temperature", "m.time"
    )


def band_filter_flat(flat: DataFrame, target: float = DEFAULT_TARGET, tol: float = DEFAULT_TOLERANCE, column: str = "temperature") -> DataFrame:
    """Band filter over an already flat readings table.

    Written as plain comparisons on a column, so on a Parquet table it reaches
    the scan as pushed filters and row groups outside the band are skipped.
    """
    x = F.col(column)
    return flat.where((x >= F.lit(target - tol)) & (x <= F.lit(target + tol)) & ~F.isnan(x))


def band_values_by_station(stations: DataFrame, target: float = DEFAULT_TARGET, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    kept = F.filter(F.coalesce("measurements", _empty_like_measurements()), _band(target, tol))
    return stations.select("station_id", F.transform(kept, lambda m: m["temperature"]).alias("matches"))


def band_count(stations: DataFrame, target: float = DEFAULT_TARGET, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    """One row: ``target, matched`` over all stations (0, never null, when nothing matches)."""
    return stations.agg(F.coalesce(F.sum(match_count(F.col("measurements"), target, tol)), F.lit(0)).cast("long").alias("matched")).select(
        F.lit(float(target)).alias("target"), "matched"
    )


def band_report(stations: DataFrame, target: float = DEFAULT_TARGET, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    """``band_count`` plus the report line ``Temperature: <t>, Count: <n>``."""
    return band_count(stations, target, tol).withColumn(
        "line",
        F.concat(F.lit("Temperature: "), F.col("target").cast("string"), F.lit(", Count: "), F.col("matched").cast("string")),
    )


def band_counts_by_city(stations: DataFrame, target: float = DEFAULT_TARGET, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    return stations.groupBy("city").agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum(match_count(F.col("measurements"), target, tol)), F.lit(0)).cast("long").alias("matched"),
    )


def reading_counts(stations: DataFrame) -> DataFrame:
    """Readings per station: 0 for an empty list, null for a missing one."""
    return stations.select(
        "station_id", F.when(F.col("measurements").isNotNull(), F.size("measurements")).cast("int").alias("readings")
    )


def target_grid(start: float, stop: float, step: float) -> list[float]:
    """Targets ``start, start + step, ... <= stop`` computed as exact multiples of ``step``."""
    n = int(math.floor((stop - start) / step + 1e-9)) + 1
    return [start + i * step for i in range(n)]


def reached_targets(temperature: Column, start: float, stop: float, step: float, tol: float) -> Column:
    """The targets of a regular grid whose band holds ``temperature``, as an array.

    Only the few targets around the temperature are tried (found from its place on
    the grid, widened by one step for rounding); the exact comparison decides.
    """
    last = len(target_grid(start, stop, step)) - 1
    # Temperatures far off the grid reach no target; clamping keeps infinite ones countable.
    near = F.greatest(F.lit(start - tol - 2 * step), F.least(F.lit(start + last * step + tol + 2 * step), temperature))
    low = F.least(F.greatest(F.floor((near - tol - start) / step) - 1, F.lit(0)), F.lit(last))
    high = F.greatest(F.least(F.ceil((near + tol - start) / step) + 1, F.lit(last)), F.lit(0))
    targets = F.transform(F.sequence(low.cast("long"), high.cast("long")), lambda i: F.lit(start) + i.cast("double") * F.lit(step))
    return F.when(temperature.isNotNull(), F.filter(targets, lambda t: in_band(temperature, t, tol)))


def band_counts_by_target(
    stations: DataFrame, start: float = -10.0, stop: float = 35.0, step: float = 0.5, tol: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Matching readings for every target of a regular grid, all targets present.

    Readings are first reduced to ``(temperature, count)``, so no reading is
    paired with every target.  The grid is a parameter-sized list, so joining the
    counts to it is a bounded broadcast.
    """
    temps = (
        stations.select(F.explode("measurements").alias("m"))
        .groupBy(F.col("m.temperature").alias("temperature"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    reached = temps.select("readings", F.explode(reached_targets(F.col("temperature"), start, stop, step, tol)).alias("target"))
    matched = reached.groupBy("target").agg(F.sum("readings").alias("matched"))
    grid = stations.sparkSession.createDataFrame([(t,) for t in target_grid(start, stop, step)], "target double")
    return grid.join(F.broadcast(matched), "target", "left").select("target", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"))


def band_counts_by_station_target(
    stations: DataFrame, start: float = -10.0, stop: float = 35.0, step: float = 0.5, tol: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Matching readings per station and target of a regular grid: ``station_id, target, matched``.

    Pairs without a match have no row.
    """
    flat = stations.select("station_id", F.explode("measurements").alias("m"))
    reached = flat.select("station_id", F.explode(reached_targets(F.col("m.temperature"), start, stop, step, tol)).alias("target"))
    return reached.groupBy("station_id", "target").agg(F.count(F.lit(1)).alias("matched"))


def hourly_temperatures_by_city(stations: DataFrame, fault: float = 999.9) -> DataFrame:
    """Per city and hour of the day: ``readings, min_temp, mean_temp, max_temp``.

    Cities are compared in lower case without outer spaces.  Readings without a
    finite temperature, with the sensors' fault code or an hour outside 0 to 23 are
    left out.
    """
    city = F.lower(F.trim("city")).alias("city")
    flat = stations.select(city, F.explode("measurements").alias("m")).select("city", F.col("m.time").alias("hour"), "m.temperature")
    valid = flat.where("hour between 0 and 23 and abs(temperature) < double('Infinity')").where(F.col("temperature") != fault)
    return valid.groupBy("city", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temp"),
        F.avg("temperature").alias("mean_temp"),
        F.max("temperature").alias("max_temp"),
    )


def sensor_check(stations: DataFrame, fault: float = 999.9) -> DataFrame:
    """Faulty readings and bias of every station: ``station_id, readings, faulty, bias``.

    A reading is valid with an hour from 0 to 23 and a finite temperature other than the sensors' fault
    code.  ``bias`` is the mean distance of a station's valid readings from the median of its city (in lower
    case, without outer spaces) at that hour; it is null without valid readings or without a city.  Medians
    are taken from the counts of distinct temperatures, so a large city is summed up before the shuffle.
    """

    def is_valid(m: Column) -> Column:
        t = m["temperature"]
        valid = m["time"].between(0, 23) & (F.abs(t) < F.lit(float("inf"))) & ~F.isnan(t) & (t != fault)
        return F.coalesce(valid, F.lit(False))

    listed = F.coalesce("measurements", _empty_like_measurements())
    checked = stations.select("station_id", F.lower(F.trim("city")).alias("city"), F.size(listed).cast("long").alias("readings"), F.filter(listed, is_valid).alias("valid"))
    flat = checked.where("city is not null").select("station_id", "city", F.explode("valid").alias("m")).select("station_id", "city", F.col("m.time").alias("hour"), "m.temperature")
    normal = flat.groupBy("city", "hour").agg(F.percentile("temperature", F.lit(0.5)).alias("normal"))
    hourly = flat.groupBy("station_id", "city", "hour").agg(F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("n"))
    off = F.sum(F.col("total") - F.col("n") * F.col("normal")) / F.sum("n")
    bias = hourly.join(normal, ["city", "hour"]).groupBy("station_id").agg(off.alias("bias"))
    faulty = (F.col("readings") - F.size("valid")).alias("faulty")
    return checked.select("station_id", "readings", faulty).join(bias, "station_id", "left")
