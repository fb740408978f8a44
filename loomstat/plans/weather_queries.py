"""Weather reports over the ``observations``, ``weather_lines`` and ``stations`` tables.

Each function takes a Spark session and a folder of tables and returns a
lazy DataFrame with the report's columns.  Operators live in
``loomstat.operators.weather`` and ``loomstat.sources.observations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators import weather as W
from loomstat.operators.order import sort_by_key as _sort_by_key
from loomstat.operators.scan import label_runs as _label_runs
from loomstat.operators.scan import ordered_scan
from loomstat.operators.series import value_histogram as _value_histogram
from loomstat.operators.series import weighted_mean as _weighted_mean
from loomstat.plans.tables import observations, stations, weather_lines
from loomstat.sources.observations import READ_OBSERVATIONS_SQL, parse_weather_lines
from loomstat.sources.observations import quarantine_weather_lines as _quarantine

# The station the single-station reports follow by default: the busiest one.
DEFAULT_STATION = "USQ00094001"


def filter_station(spark: SparkSession, folder: str, station: str = DEFAULT_STATION) -> DataFrame:
    """All columns of one station's observations."""
    return W.filter_station(observations(spark, folder), station)


def filter_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Only the TMAX and TMIN readings, nulls kept."""
    obs = observations(spark, folder).select("seq", "station", "obs_date", "element", "value")
    return W.filter_elements(obs)


def pair_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each TMIN with the latest earlier TMAX of its station-day."""
    return W.pair_in_order(observations(spark, folder))


def temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    """Range in degrees of every ordered pair."""
    return W.temperature_range(observations(spark, folder))


def pair_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Highest TMAX and lowest TMIN per station-day."""
    return W.pair_by_key(observations(spark, folder))


def attach_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Observations with their station's continent."""
    obs = observations(spark, folder).select("seq", "station", "obs_date", "element", "value")
    joined = W.attach_continent(obs, stations(spark, folder))
    return joined.select("seq", "station", "obs_date", "element", "value", "continent")


def station_daily_range(spark: SparkSession, folder: str, station: str = DEFAULT_STATION) -> DataFrame:
    """One station's pair ranges in date order."""
    return W.station_daily_range(observations(spark, folder), station)


def daily_mean_range(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide mean range per date from ordered pairs."""
    return W.daily_mean_range(observations(spark, folder))


def daily_mean_range_float32(spark: SparkSession, folder: str) -> DataFrame:
    """The same in 32-bit float arithmetic."""
    return W.daily_mean_range(observations(spark, folder), float32=True)


def daily_mean_range_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide mean range per date from order-free station-day pairs."""
    return W.daily_mean_range(observations(spark, folder), pairing="by_key")


def daily_mean_range_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide mean range per date from nested station-day records."""
    return W.nested_mean_range(observations(spark, folder))


def continent_daily_mean_range(spark: SparkSession, folder: str) -> DataFrame:
    """Mean range per continent and date."""
    return W.continent_daily_mean_range(observations(spark, folder), stations(spark, folder))


def continent_daily_mean_range_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Mean range per continent and date from order-free pairs, for tables without a row order."""
    return W.continent_daily_mean_range(observations(spark, folder), stations(spark, folder), pairing="by_key")


def station_mean_range(spark: SparkSession, folder: str) -> DataFrame:
    """Mean range of each station over the whole period."""
    return W.station_mean_range(observations(spark, folder))


def station_day_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every station-day's readings nested into one record."""
    return W.station_day_records(observations(spark, folder))


def station_day_records_contiguous(spark: SparkSession, folder: str) -> DataFrame:
    """Records of adjacent rows of one station-day within a file."""
    return W.station_day_records_contiguous(observations(spark, folder))


def contiguous_records_daily_mean_range(spark: SparkSession, folder: str) -> DataFrame:
    """Mean range per date when pairs form only inside contiguous records."""
    return W.contiguous_mean_range(observations(spark, folder))


def label_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run number of each row among adjacent rows of one station-day in its file."""
    obs = observations(spark, folder).select("seq", "file", "station", "obs_date")
    runs = _label_runs(obs, ["station", "obs_date"], ["seq"], ["file"])
    return runs.select("seq", "file", "station", "obs_date", "run_id")


LABEL_RUNS_SQL = """
SELECT seq, file, station, obs_date,
       sum(brk) OVER (PARTITION BY file ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS run_id
FROM (SELECT *, CASE WHEN lag(seq) OVER w IS NOT NULL
                      AND lag(station) OVER w IS NOT DISTINCT FROM station
                      AND lag(obs_date) OVER w IS NOT DISTINCT FROM obs_date THEN 0 ELSE 1 END AS brk
      FROM observations WINDOW w AS (PARTITION BY file ORDER BY seq))
"""


def duplicate_reading_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Readings re-sent back to back within a station-day."""
    return W.duplicate_reading_runs(observations(spark, folder))


def station_element_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Days with any reading, with TMAX, with TMIN and with both, per station."""
    return W.station_element_coverage(observations(spark, folder))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days sent after the station had already sent a later date."""
    return W.late_readings(observations(spark, folder))


def readings_per_record_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many station-days carry each number of readings."""
    return W.readings_per_record_histogram(observations(spark, folder))


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each reading value per element."""
    return _value_histogram(observations(spark, folder), "value", by=["element"])


VALUE_HISTOGRAM_SQL = """
SELECT element, value, count(*)::BIGINT AS freq FROM observations WHERE value IS NOT NULL GROUP BY element, value
"""


def weighted_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-weighted mean of the value histogram per element."""
    hist = _value_histogram(observations(spark, folder), "value", by=["element"])
    return _weighted_mean(hist, "value", "freq", by=["element"])


WEIGHTED_MEAN_SQL = """
SELECT element, avg(value) AS mean, count(*)::BIGINT AS total_weight
FROM observations WHERE value IS NOT NULL GROUP BY element
"""


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The station list in ascending station order, with positions."""
    st = stations(spark, folder).select("station", "name", "continent")
    return _sort_by_key(st, ["station"])


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations parsed from raw lines, malformed lines dropped."""
    return parse_weather_lines(weather_lines(spark, folder), on_malformed="drop")


def quarantine_weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed raw lines with their reason."""
    return _quarantine(weather_lines(spark, folder))


def file_order_daily_mean_range(spark: SparkSession, folder: str) -> DataFrame:
    """Mean range per date with one pairing state per raw file, in line order."""
    parsed = parse_weather_lines(weather_lines(spark, folder), on_malformed="drop")
    return W.mean_range(W.file_order_pairs(parsed), ("obs_date",))


FILE_ORDER_DAILY_MEAN_RANGE_SQL = f"""
WITH p AS ({READ_OBSERVATIONS_SQL}),
t AS (SELECT * FROM p WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL),
m AS (SELECT *, max(CASE WHEN element = 'TMAX' THEN line_no END)
                OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_line
      FROM t)
SELECT m.obs_date, sum(x.value - m.value) / (10.0 * count(*)) AS mean_range, count(*)::BIGINT AS n_pairs
FROM m JOIN t x ON x.file = m.file AND x.line_no = m.s_line
WHERE m.element = 'TMIN' AND x.station = m.station AND x.obs_date = m.obs_date
GROUP BY m.obs_date
"""

STATION_DAY_RECORDS_SQL = """
SELECT station, obs_date,
       list(struct_pack(seq := seq, element := element, value := value) ORDER BY seq) AS readings,
       count(*)::BIGINT AS n_readings
FROM observations GROUP BY station, obs_date
"""

STATION_DAY_RECORDS_CONTIGUOUS_SQL = f"""
SELECT file, min(seq) AS first_seq, any_value(station) AS station, any_value(obs_date) AS obs_date,
       list(struct_pack(seq := seq, element := element, value := value) ORDER BY seq) AS readings,
       count(*)::BIGINT AS n_readings
FROM (SELECT o.*, r.run_id FROM observations o JOIN ({LABEL_RUNS_SQL}) r USING (seq))
GROUP BY file, run_id
"""


def file_order_daily_mean_range_float32(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means from one pairing state per file, with ranges and means in 32-bit floats.

    Lines that cannot be parsed are dropped.  Output: (obs_date, mean_range float, n_pairs).
    """
    parsed = parse_weather_lines(weather_lines(spark, folder), on_malformed="drop")
    return W.mean_range(W.file_order_pairs(parsed), ("obs_date",), float32=True)


FILE_ORDER_DAILY_MEAN_RANGE_FLOAT32_SQL = f"""
WITH p AS ({READ_OBSERVATIONS_SQL}),
t AS (SELECT * FROM p WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL),
m AS (SELECT *, max(CASE WHEN element = 'TMAX' THEN line_no END)
                OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_line
      FROM t)
SELECT m.obs_date,
       (sum(((x.value - m.value) / 10.0)::FLOAT::DOUBLE)::FLOAT / count(*)::FLOAT)::FLOAT AS mean_range,
       count(*)::BIGINT AS n_pairs
FROM m JOIN t x ON x.file = m.file AND x.line_no = m.s_line
WHERE m.element = 'TMIN' AND x.station = m.station AND x.obs_date = m.obs_date
GROUP BY m.obs_date
"""
