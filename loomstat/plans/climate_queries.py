"""Climate reports over the ``observations`` and ``stations`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomstat.operators import climate as C
from loomstat.operators import daily_series as D
from loomstat.plans.series_queries import runs_sql
from loomstat.plans.tables import observations, stations


def heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Three or more successive days that are unusually hot for their station."""
    return C.heat_waves(observations(spark, folder))


def degree_day_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Growth stages: spells of days that each gather 100 degree-days above 10 degrees."""
    return C.degree_day_spells(observations(spark, folder))


def station_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each station's daily temperature range most likely jumped, as after a move."""
    return D.station_breaks(observations(spark, folder))


def neighbour_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily high next to the mean of the stations within 500 km, to spot faulty readings."""
    return C.neighbour_comparison(observations(spark, folder), stations(spark, folder))


_WARM_DAYS_SQL = """
SELECT station, obs_date, greatest((max(value) FILTER (element = 'TMAX') + min(value) FILTER (element = 'TMIN')) / 2 - 100, 0) AS warmth
FROM observations
WHERE element IN ('TMAX', 'TMIN') AND value <> -9999 AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT element) = 2
"""

DEGREE_DAY_SPELLS_SQL = f"""
WITH s AS (SELECT *, sum(n_rows) OVER (PARTITION BY station ORDER BY run_id)::BIGINT AS last
           FROM ({runs_sql(_WARM_DAYS_SQL, "station", "obs_date", "warmth", 1000)})),
d AS (SELECT station, obs_date, row_number() OVER (PARTITION BY station ORDER BY obs_date) AS number FROM ({_WARM_DAYS_SQL}))
SELECT s.station, run_id AS spell_no, a.obs_date AS start_date, b.obs_date AS end_date, n_rows AS n_days, total / 10 AS total
FROM s JOIN d a ON a.station = s.station AND a.number = last - n_rows + 1 JOIN d b ON b.station = s.station AND b.number = last
"""
