"""Jobs over weather stations with nested readings (``stations``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import readings
from kestrel.sources.tables import read_table

TARGET = 15.0
TOLERANCE = 1.0


def load_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def station_band_report(spark: SparkSession, tables_dir: str, target: float = TARGET, tol: float = TOLERANCE) -> DataFrame:
    """Readings within ``tol`` of ``target`` over all stations, with the report line."""
    return readings.band_report(load_stations(spark, tables_dir), target, tol)


def station_readings_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per nested reading: ``station_id, city, pos, temperature, time``."""
    return readings.readings_flat(load_stations(spark, tables_dir))


def station_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's temperatures in recorded order (hours dropped)."""
    return readings.station_temperatures(load_stations(spark, tables_dir))


def band_readings(spark: SparkSession, tables_dir: str, target: float = TARGET, tol: float = TOLERANCE) -> DataFrame:
    """Every reading within the band, with its station and position."""
    return readings.band_readings(load_stations(spark, tables_dir), target, tol)


def band_values_by_station(spark: SparkSession, tables_dir: str, target: float = TARGET, tol: float = TOLERANCE) -> DataFrame:
    """Per station, the in-band temperatures in recorded order (empty, never null)."""
    return readings.band_values_by_station(load_stations(spark, tables_dir), target, tol)


def band_counts_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching readings for each target from -10.0 to 35.0 in steps of 0.5 (91 rows)."""
    return readings.band_counts_by_target(load_stations(spark, tables_dir), -10.0, 35.0, 0.5, TOLERANCE)


def band_counts_by_station_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same sweep by station: matching readings for each station and target that has any."""
    return readings.band_counts_by_station_target(load_stations(spark, tables_dir), -10.0, 35.0, 0.5, TOLERANCE)


def city_hourly_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, mean and highest temperature of each city for every hour of the day, faulty readings left out."""
    return readings.hourly_temperatures_by_city(load_stations(spark, tables_dir))


def station_sensor_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's faulty readings, and how far the others lie from what its city usually has at that hour."""
    return readings.sensor_check(load_stations(spark, tables_dir))


def band_counts_by_city(spark: SparkSession, tables_dir: str, target: float = TARGET, tol: float = TOLERANCE) -> DataFrame:
    """Per city exactly as stored: its stations and its in-band readings."""
    return readings.band_counts_by_city(load_stations(spark, tables_dir), target, tol)


def station_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per station: 0 for an empty list, null for a missing one."""
    return readings.reading_counts(load_stations(spark, tables_dir))


# ----------------------------------------------------------------------------- equivalent SQL
# The band for target 15 and tolerance 1: 14.0 <= t <= 16.0, NaN and NULL excluded.
_IN_BAND = "(m.temperature >= 14.0 AND m.temperature <= 16.0 AND NOT isnan(m.temperature))"

_FLAT = """flat AS (
  SELECT station_id, city, i - 1 AS pos, measurements[i] AS m
  FROM stations, LATERAL (SELECT unnest(range(1, coalesce(len(measurements), 0) + 1)) AS i))"""

STATION_BAND_REPORT_SQL = f"""
WITH {_FLAT}
SELECT 15.0::DOUBLE AS target, count(*)::BIGINT AS matched, 'Temperature: 15.0, Count: ' || count(*) AS line
FROM flat WHERE {_IN_BAND}
"""

STATION_READINGS_FLAT_SQL = f"""
WITH {_FLAT}
SELECT station_id, city, CAST(pos AS INTEGER) AS pos, m.temperature AS temperature, m.time AS time FROM flat
"""

STATION_TEMPERATURES_SQL = """
SELECT station_id, list_transform(measurements, lambda m: m.temperature) AS temperatures FROM stations
"""

BAND_READINGS_SQL = f"""
WITH {_FLAT}
SELECT station_id, CAST(pos AS INTEGER) AS pos, m.temperature AS temperature, m.time AS time FROM flat WHERE {_IN_BAND}
"""

BAND_VALUES_BY_STATION_SQL = f"""
SELECT station_id,
       list_transform(list_filter(coalesce(measurements, []), lambda m: coalesce({_IN_BAND}, false)), lambda m: m.temperature) AS matches
FROM stations
"""

BAND_COUNTS_BY_TARGET_SQL = f"""
WITH {_FLAT},
targets AS (SELECT CAST(-10.0 + i * 0.5 AS DOUBLE) AS target FROM range(91) t(i)),
hits AS (SELECT t.target, count(*) AS matched FROM targets t JOIN flat ON
           m.temperature >= t.target - 1.0 AND m.temperature <= t.target + 1.0 AND NOT isnan(m.temperature)
         GROUP BY t.target)
SELECT t.target, coalesce(h.matched, 0)::BIGINT AS matched FROM targets t LEFT JOIN hits h USING (target)
"""

BAND_COUNTS_BY_STATION_TARGET_SQL = f"""
WITH {_FLAT},
targets AS (SELECT CAST(-10.0 + i * 0.5 AS DOUBLE) AS target FROM range(91) t(i))
SELECT station_id, t.target, count(*)::BIGINT AS matched FROM targets t JOIN flat ON
  m.temperature >= t.target - 1.0 AND m.temperature <= t.target + 1.0 AND NOT isnan(m.temperature)
GROUP BY station_id, t.target
"""

CITY_HOURLY_TEMPERATURES_SQL = f"""
WITH {_FLAT}
SELECT lower(trim(city, ' ')) AS city, m.time AS hour, count(*)::BIGINT AS readings,
       min(m.temperature) AS min_temp, avg(m.temperature) AS mean_temp, max(m.temperature) AS max_temp
FROM flat WHERE m.time BETWEEN 0 AND 23 AND isfinite(m.temperature) AND m.temperature <> 999.9
GROUP BY 1, 2
"""

STATION_SENSOR_CHECK_SQL = f"""
WITH {_FLAT},
valid AS (SELECT station_id, lower(trim(city, ' ')) AS city, m.time AS hour, m.temperature AS t FROM flat
          WHERE m.time BETWEEN 0 AND 23 AND isfinite(m.temperature) AND m.temperature <> 999.9),
normal AS (SELECT city, hour, median(t) AS normal FROM valid GROUP BY ALL),
bias AS (SELECT station_id, avg(t - normal) AS bias FROM valid JOIN normal USING (city, hour) GROUP BY station_id),
good AS (SELECT station_id, count(*) AS n FROM valid GROUP BY station_id)
SELECT station_id, coalesce(len(measurements), 0)::BIGINT AS readings,
       (coalesce(len(measurements), 0) - coalesce(n, 0))::BIGINT AS faulty, bias
FROM stations LEFT JOIN good USING (station_id) LEFT JOIN bias USING (station_id)
"""

BAND_COUNTS_BY_CITY_SQL = f"""
SELECT city, count(*)::BIGINT AS stations,
       coalesce(sum(len(list_filter(coalesce(measurements, []), lambda m: coalesce({_IN_BAND}, false)))), 0)::BIGINT AS matched
FROM stations GROUP BY city
"""

STATION_READING_COUNTS_SQL = """
SELECT station_id, CAST(len(measurements) AS INTEGER) AS readings FROM stations
"""
