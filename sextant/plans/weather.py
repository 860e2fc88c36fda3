"""Daily station observations: extreme temperatures per station in degrees
Fahrenheit.  The extreme is taken in integer tenths of a degree and converted
once per station, so the conversion is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.functions.numeric import fahrenheit_from_tenths
from sextant.operators.relational import filter_equals, filter_in
from sextant.sources.tables import read_table


def station_extremes(obs: DataFrame, measure: str, lowest: bool) -> DataFrame:
    """Lowest (or highest) ``value`` of ``measure`` per station, in °F to 2
    places.  Quality flags are ignored."""
    pick = F.min if lowest else F.max
    return (
        filter_equals(obs, "measure_type", measure)
        .groupBy("station_id")
        .agg(pick("value").alias("_t"))
        .select("station_id", fahrenheit_from_tenths(F.col("_t")).alias("temperature_f"))
    )


def min_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN per station in °F, coldest first."""
    return station_extremes(read_table(spark, data_dir, "weather_obs"), "TMIN", True).orderBy(
        "temperature_f", "station_id"
    )


def max_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest TMAX per station in °F."""
    return station_extremes(read_table(spark, data_dir, "weather_obs"), "TMAX", False)


def max_precipitation_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day with the most precipitation (PRCP, tenths of a millimetre) per
    station, the earliest such day on ties.  One struct maximum per station,
    so the choice is made in the partial aggregate before the shuffle."""
    prcp = filter_equals(read_table(spark, data_dir, "weather_obs"), "measure_type", "PRCP")
    best = prcp.groupBy("station_id").agg(
        F.max(F.struct(F.col("value"), (-F.col("obs_date")).alias("neg_date"))).alias("_m")
    )
    return best.select(
        "station_id",
        (-F.col("_m.neg_date")).alias("obs_date"),
        F.col("_m.value").alias("prcp_tenths_mm"),
    )


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily high and low in °F (not rounded) and total precipitation per
    station and month, from values without a quality flag.  Repeated
    observations count once; a measure that a month lacks is NULL."""
    obs = filter_in(read_table(spark, data_dir, "weather_obs"), "measure_type", ["TMAX", "TMIN", "PRCP"])
    daily = obs.where(F.col("q_flag").isNull()).dropDuplicates(["station_id", "obs_date", "measure_type"])
    value = lambda measure: F.when(F.col("measure_type") == measure, F.col("value"))
    return daily.groupBy("station_id", F.floor(F.col("obs_date") / 100).cast("int").alias("month")).agg(
        (F.avg(value("TMAX")) * 0.18 + 32).alias("avg_high_f"),
        (F.avg(value("TMIN")) * 0.18 + 32).alias("avg_low_f"),
        F.sum(value("PRCP")).alias("precipitation"),
    )


# ------------------------------------------------------ expected-result SQL

MIN_TEMPERATURE_SQL = """
SELECT station_id, round(min(value) * 0.1 * 9 / 5 + 32, 2) AS temperature_f
FROM weather_obs WHERE measure_type = 'TMIN'
GROUP BY station_id ORDER BY temperature_f, station_id
"""

MAX_PRECIPITATION_SQL = """
SELECT station_id, obs_date, value AS prcp_tenths_mm
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY value DESC, obs_date) AS r
      FROM weather_obs WHERE measure_type = 'PRCP')
WHERE r = 1
"""

MAX_TEMPERATURE_SQL = """
SELECT station_id, round(max(value) * 0.1 * 9 / 5 + 32, 2) AS temperature_f
FROM weather_obs WHERE measure_type = 'TMAX' GROUP BY station_id
"""

STATION_MONTHLY_CLIMATE_SQL = """
WITH d AS (SELECT DISTINCT station_id, obs_date, measure_type, value FROM weather_obs
           WHERE q_flag IS NULL AND measure_type IN ('TMAX', 'TMIN', 'PRCP'))
SELECT station_id, obs_date // 100 AS month,
       avg(value) FILTER (measure_type = 'TMAX') * 0.1 * 9 / 5 + 32 AS avg_high_f,
       avg(value) FILTER (measure_type = 'TMIN') * 0.1 * 9 / 5 + 32 AS avg_low_f,
       CAST(sum(value) FILTER (measure_type = 'PRCP') AS BIGINT) AS precipitation
FROM d GROUP BY ALL
"""
