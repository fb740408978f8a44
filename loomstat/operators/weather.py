"""Daily temperature ranges from long-format weather observations.

Observations are rows ``(seq, station, obs_date, element, value)`` with
values in tenths of a degree.  A range is ``(tmax - tmin) / 10``; negative
ranges and sentinel values such as -9999 count, since no quality filter is
applied.  Elements compare exactly: ``tmax`` or ``TMAX `` are other elements.

Two pairings of maximum and minimum readings exist:

* ``pair_in_order`` follows the load order ``seq``: each TMIN pairs with the
  latest earlier TMAX of its station-day.  One TMAX can serve several TMINs
  and a TMIN before any TMAX gives nothing.
* ``pair_by_key`` ignores order: the largest TMAX and smallest TMIN of each
  station-day form its pair.

``order`` arguments name one or more columns that give the load order, for
example ``("seq",)`` for a loaded table or ``("file", "line_no")`` for raw
files.  Paired outputs carry ``tmin_<col>`` and ``tmax_<col>`` for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.operators.scan import label_runs, ordered_scan

# The two measurements that make a temperature range.
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")
STATION_DAY = ("station", "obs_date")


def filter_station(obs: DataFrame, station: str) -> DataFrame:
    """Rows of one station, matched exactly (case and spaces count)."""
    return obs.where(F.col("station") == F.lit(station))


FILTER_STATION_SQL = "SELECT * FROM observations WHERE station = 'USQ00094001'"


def filter_elements(obs: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Rows whose element equals one of ``elements`` exactly; null values kept."""
    return obs.where(F.col("element").isin(*elements))


FILTER_ELEMENTS_SQL = """
SELECT seq, station, obs_date, element, value FROM observations WHERE element IN ('TMAX', 'TMIN')
"""


def _temperatures(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("element").isin(*TEMPERATURE_ELEMENTS) & F.col("value").isNotNull())


def pair_in_order(
    obs: DataFrame,
    order: Sequence[str] = ("seq",),
    by: Sequence[str] = STATION_DAY,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Pair each TMIN with the latest earlier TMAX of its station-day.

    Output: ``(*by, tmin_<order>..., tmax_<order>..., tmax, tmin)``, one row per
    pair.  Rows of one station-day pair across files and batches alike.
    """
    order, by = list(order), list(by)
    temps = _temperatures(obs).select(*by, *order, "element", "value")
    latest_max = F.when(
        F.col("element") == "TMAX",
        F.struct(*[F.col(o).alias(f"tmax_{o}") for o in order], F.col("value").alias("tmax")),
    )
    scanned = ordered_scan(temps, by, order, lasts={"_max": (latest_max, True)}, chunk_rows=chunk_rows)
    pairs = scanned.where((F.col("element") == "TMIN") & F.col("_max").isNotNull())
    return pairs.select(
        *by,
        *[F.col(o).alias(f"tmin_{o}") for o in order],
        *[F.col(f"_max.tmax_{o}").alias(f"tmax_{o}") for o in order],
        F.col("_max.tmax").alias("tmax"),
        F.col("value").alias("tmin"),
    )


# Pairs in load order: the latest TMAX before each TMIN of the station-day.
PAIR_IN_ORDER_SQL = """
WITH t AS (
  SELECT station, obs_date, seq, element, value FROM observations
  WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL
), m AS (
  SELECT *, max(CASE WHEN element = 'TMAX' THEN seq END)
            OVER (PARTITION BY station, obs_date ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tmax_seq
  FROM t
)
SELECT m.station, m.obs_date, m.seq AS tmin_seq, m.tmax_seq, x.value AS tmax, m.value AS tmin
FROM m JOIN t x ON x.seq = m.tmax_seq
WHERE m.element = 'TMIN'
"""


def range_degrees() -> Column:
    """``(tmax - tmin) / 10``: a pair's range in degrees."""
    return (F.col("tmax") - F.col("tmin")) / F.lit(10.0)


def temperature_range(obs: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Every ordered pair's range: (station, obs_date, tmin_<order>..., temp_range)."""
    pairs = pair_in_order(obs, order)
    return pairs.select(*STATION_DAY, *[f"tmin_{o}" for o in order], range_degrees().alias("temp_range"))


TEMPERATURE_RANGE_SQL = f"""
SELECT station, obs_date, tmin_seq, (tmax - tmin) / 10.0 AS temp_range FROM ({PAIR_IN_ORDER_SQL})
"""


def pair_by_key(obs: DataFrame) -> DataFrame:
    """Largest TMAX and smallest TMIN per station-day, and their range.

    One hash aggregate; map-side partial aggregation absorbs repeats of a
    station-day, however many there are.
    """
    temps = _temperatures(obs)
    agg = temps.groupBy(*STATION_DAY).agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    )
    both = agg.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    return both.select(*STATION_DAY, "tmax", "tmin", range_degrees().alias("temp_range"))


PAIR_BY_KEY_SQL = """
SELECT station, obs_date, tmax, tmin, (tmax - tmin) / 10.0 AS temp_range FROM (
  SELECT station, obs_date,
         max(CASE WHEN element = 'TMAX' THEN value END) AS tmax,
         min(CASE WHEN element = 'TMIN' THEN value END) AS tmin
  FROM observations WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL
  GROUP BY station, obs_date)
WHERE tmax IS NOT NULL AND tmin IS NOT NULL
"""


def station_continents(stations: DataFrame) -> DataFrame:
    """One ``(station, continent)`` row per listed station with a continent.

    Repeated station rows are exact copies, so the distinct pairs hold one
    row per station; a distinct on the pair stays a hash aggregate.
    """
    listed = stations.where(F.col("continent").isNotNull()).select("station", "continent")
    return listed.distinct()


def attach_continent(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each row's continent; rows of unlisted stations drop out.

    The station list is a dimension table: adaptive execution broadcasts it
    when its measured size is small and falls back to a shuffle join (with
    skew splitting for a hot station) when it is not.
    """
    return df.join(station_continents(stations), "station", "inner")


ATTACH_CONTINENT_SQL = """
SELECT o.seq, o.station, o.obs_date, o.element, o.value, s.continent
FROM observations o
JOIN (SELECT DISTINCT station, continent FROM stations WHERE continent IS NOT NULL) s ON o.station = s.station
"""


def mean_range(pairs: DataFrame, by: Sequence[str] = ("obs_date",), float32: bool = False) -> DataFrame:
    """Unweighted mean range of the pairs per group: (*by, mean_range, n_pairs).

    By default whole tenths are summed and divided once, so the result does
    not depend on how rows are partitioned.  ``float32`` reproduces 32-bit
    arithmetic: each range is a float, the ranges are summed as a double,
    and the narrowed sum is divided by the count in float precision.
    """
    n_pairs = F.count(F.lit(1)).alias("n_pairs")
    if float32:
        ranges = pairs.withColumn("_r", ((F.col("tmax") - F.col("tmin")) / F.lit(10.0)).cast("float"))
        agg = ranges.groupBy(*by).agg(F.sum(F.col("_r").cast("double")).alias("_s"), n_pairs)
        mean = (F.col("_s").cast("float").cast("double") / F.col("n_pairs")).cast("float")
    else:
        agg = pairs.groupBy(*by).agg(F.sum(F.col("tmax") - F.col("tmin")).alias("_s"), n_pairs)
        mean = F.col("_s") / (F.lit(10.0) * F.col("n_pairs"))
    return agg.select(*by, mean.alias("mean_range"), "n_pairs")


def daily_mean_range(
    obs: DataFrame, pairing: str = "in_order", order: Sequence[str] = ("seq",), float32: bool = False
) -> DataFrame:
    """Mean range over all stations per date: (obs_date, mean_range, n_pairs).

    ``pairing`` is ``"in_order"`` (default, needs ``order``) or ``"by_key"``.
    """
    pairs = pair_in_order(obs, order) if pairing == "in_order" else pair_by_key(obs)
    return mean_range(pairs, ("obs_date",), float32)


DAILY_MEAN_RANGE_SQL = f"""
SELECT obs_date, sum(tmax - tmin) / (10.0 * count(*)) AS mean_range, count(*)::BIGINT AS n_pairs
FROM ({PAIR_IN_ORDER_SQL}) GROUP BY obs_date
"""

DAILY_MEAN_RANGE_FLOAT32_SQL = f"""
SELECT obs_date, (sum(((tmax - tmin) / 10.0)::FLOAT::DOUBLE)::FLOAT / count(*)::FLOAT)::FLOAT AS mean_range,
       count(*)::BIGINT AS n_pairs
FROM ({PAIR_IN_ORDER_SQL}) GROUP BY obs_date
"""

DAILY_MEAN_RANGE_BY_KEY_SQL = f"""
SELECT obs_date, sum(tmax - tmin) / (10.0 * count(*)) AS mean_range, count(*)::BIGINT AS n_pairs
FROM ({PAIR_BY_KEY_SQL}) GROUP BY obs_date
"""


def continent_daily_mean_range(
    obs: DataFrame, stations: DataFrame, order: Sequence[str] = ("seq",), pairing: str = "in_order"
) -> DataFrame:
    """Mean range per continent and date: (continent, obs_date, mean_range, n_pairs).

    ``pairing`` is ``"in_order"`` (default, needs ``order``) or ``"by_key"``.
    """
    pairs = pair_in_order(obs, order) if pairing == "in_order" else pair_by_key(obs)
    return mean_range(attach_continent(pairs, stations), ("continent", "obs_date"))


CONTINENT_DAILY_MEAN_RANGE_SQL = f"""
SELECT s.continent, p.obs_date, sum(tmax - tmin) / (10.0 * count(*)) AS mean_range, count(*)::BIGINT AS n_pairs
FROM ({PAIR_IN_ORDER_SQL}) p
JOIN (SELECT DISTINCT station, continent FROM stations WHERE continent IS NOT NULL) s ON p.station = s.station
GROUP BY s.continent, p.obs_date
"""

CONTINENT_DAILY_MEAN_RANGE_BY_KEY_SQL = f"""
SELECT continent, obs_date, sum(tmax - tmin) / (10.0 * count(*)) AS mean_range, count(*)::BIGINT AS n_pairs
FROM ({PAIR_BY_KEY_SQL}) JOIN (SELECT DISTINCT station, continent FROM stations WHERE continent IS NOT NULL) USING (station)
GROUP BY continent, obs_date
"""


def station_mean_range(obs: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Mean range of each station over all its pairs: (station, mean_range, n_pairs)."""
    return mean_range(pair_in_order(obs, order), ("station",))


STATION_MEAN_RANGE_SQL = f"""
SELECT station, sum(tmax - tmin) / (10.0 * count(*)) AS mean_range, count(*)::BIGINT AS n_pairs
FROM ({PAIR_IN_ORDER_SQL}) GROUP BY station
"""


def station_daily_range(obs: DataFrame, station: str, order: Sequence[str] = ("seq",)) -> DataFrame:
    """One station's pair ranges in date order: (obs_date, tmin_<order>..., temp_range).

    The station filter runs before the pairing window, so only that
    station's rows are shuffled.
    """
    pairs = pair_in_order(filter_station(obs, station), order)
    out = pairs.select("obs_date", *[f"tmin_{o}" for o in order], range_degrees().alias("temp_range"))
    return out.orderBy("obs_date", *[f"tmin_{o}" for o in order])


STATION_DAILY_RANGE_SQL = f"""
SELECT obs_date, tmin_seq, (tmax - tmin) / 10.0 AS temp_range
FROM ({PAIR_IN_ORDER_SQL}) WHERE station = 'USQ00094001'
"""


def _reading(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(o) for o in order], F.col("element"), F.col("value"))


def station_day_records(obs: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Nest each station-day's rows into one record, sorted by load order.

    Output: (station, obs_date, readings, n_readings) where ``readings`` is an
    array of ``struct(*order, element, value)``.  A record holds one
    station-day, so its size is bounded by that station-day's readings.
    """
    grouped = obs.groupBy(*STATION_DAY).agg(
        F.sort_array(F.collect_list(_reading(order))).alias("readings"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return grouped


def station_day_records_contiguous(
    obs: DataFrame,
    order: Sequence[str] = ("seq",),
    within: Sequence[str] = ("file",),
    chunk_rows: int | None = None,
) -> DataFrame:
    """Nest only adjacent rows of the same station-day within a file.

    Output: (*within, first_<order[0]>, station, obs_date, readings, n_readings),
    one row per maximal run; interrupted or split station-days give several.
    """
    order, within = list(order), list(within)
    runs = label_runs(obs, list(STATION_DAY), order, within, "_run", chunk_rows)
    first = F.min(F.struct(*[F.col(o) for o in order])).alias("_first")
    # Station and date are constant within a run, so they join the group key.
    grouped = runs.groupBy(*within, "_run", *STATION_DAY).agg(
        first,
        F.sort_array(F.collect_list(_reading(order))).alias("readings"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return grouped.select(
        *within,
        *[F.col(f"_first.{o}").alias(f"first_{o}") for o in order if o not in within],
        "station",
        "obs_date",
        "readings",
        "n_readings",
    )


def record_pairs(readings: str | Column = "readings") -> Column:
    """Fold a record's sorted readings into what its pairs add up to, in a form that can be merged.

    A struct of the sum and number of TMINs before any TMAX (``lead``, ``n_lead``), the latest
    TMAX, and ``total`` and ``n``: each TMIN after a TMAX adds ``tmax - tmin`` and one.  It is a higher-order
    function, evaluated in the JVM without exploding the record.
    """
    arr = F.col(readings) if isinstance(readings, str) else readings
    init = _pair_sums(F.lit(0.0), F.lit(0).cast("bigint"), F.lit(None).cast("double"), F.lit(0.0), F.lit(0).cast("bigint"))

    def step(acc: Column, r: Column) -> Column:
        value = r["value"]
        before = _pair_sums(acc["lead"] + value, acc["n_lead"] + 1, acc["tmax"], acc["total"], acc["n"])
        pair = _pair_sums(acc["lead"], acc["n_lead"], acc["tmax"], acc["total"] + (acc["tmax"] - value), acc["n"] + 1)
        return (
            F.when(value.isNull(), acc)
            .when(r["element"] == "TMAX", _pair_sums(acc["lead"], acc["n_lead"], value, acc["total"], acc["n"]))
            .when(r["element"] == "TMIN", F.when(acc["tmax"].isNull(), before).otherwise(pair))
            .otherwise(acc)
        )

    return F.aggregate(arr, init, step)


def _pair_sums(lead: Column, n_lead: Column, tmax: Column, total: Column, n: Column) -> Column:
    return F.struct(lead.alias("lead"), n_lead.alias("n_lead"), tmax.alias("tmax"), total.alias("total"), n.alias("n"))


def _merged_pairs(parts: Column) -> Column:
    """The sums of a record from those of its parts in order: a part's first TMINs pair with the latest TMAX before it."""
    def step(acc: Column, part: Column) -> Column:
        carried = F.coalesce(acc["tmax"] * part["n_lead"] - part["lead"], F.lit(0.0))
        n_carried = F.when(acc["tmax"].isNull(), 0).otherwise(part["n_lead"])
        return F.struct(
            F.coalesce(part["tmax"], acc["tmax"]).alias("tmax"),
            (acc["total"] + part["total"] + carried).alias("total"),
            (acc["n"] + part["n"] + n_carried).alias("n"),
        )

    start = F.struct(F.lit(None).cast("double").alias("tmax"), F.lit(0.0).alias("total"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(parts, start, step)


def _mean_of_pair_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    agg = sums.groupBy(*by).agg(F.sum("_p.total").alias("_s"), F.sum("_p.n").alias("n_pairs")).where(F.col("n_pairs") > 0)
    return agg.select(*by, (F.col("_s") / (F.lit(10.0) * F.col("n_pairs"))).alias("mean_range"), "n_pairs")


def records_mean_range(records: DataFrame, by: Sequence[str] = ("obs_date",)) -> DataFrame:
    """Mean pair range per group from nested records: (*by, mean_range, n_pairs)."""
    return _mean_of_pair_sums(records.select(*by, record_pairs("readings").alias("_p")), by)


def nested_mean_range(
    obs: DataFrame,
    order: Sequence[str] = ("seq",),
    record: Sequence[str] = STATION_DAY,
    by: Sequence[str] = ("obs_date",),
    part_rows: int = 1_000_000,
) -> DataFrame:
    """``records_mean_range`` of the records that ``record`` forms, without ever holding a large one: (*by, mean_range, n_pairs).

    Every record is nested in parts that span ``part_rows`` numbers of the last order column,
    which must be numeric.  Most records lie in one part; one with a large share of all rows is
    spread over many tasks.  What the pairs of each part add up to is then merged in order.
    """
    temps = obs.where(F.col("element").isin(*TEMPERATURE_ELEMENTS) & F.col("value").isNotNull())
    place = F.struct(*order[:-1], F.floor(F.col(order[-1]) / part_rows).alias("_range"))
    parts = temps.groupBy(*record, place.alias("_part")).agg(record_pairs(F.sort_array(F.collect_list(_reading(order)))).alias("_p"))
    whole = parts.groupBy(*record).agg(F.sort_array(F.collect_list(F.struct("_part", "_p"))).alias("_parts"))
    return _mean_of_pair_sums(whole.select(*by, _merged_pairs(F.col("_parts._p")).alias("_p")), by)


def contiguous_mean_range(obs: DataFrame, order: Sequence[str] = ("seq",), within: Sequence[str] = ("file",), part_rows: int = 1_000_000) -> DataFrame:
    """``records_mean_range`` of the records of ``station_day_records_contiguous``, nested in parts: (obs_date, mean_range, n_pairs)."""
    runs = label_runs(obs, list(STATION_DAY), order, within, "_run")
    return nested_mean_range(runs, order, (*within, "_run", *STATION_DAY), part_rows=part_rows)


def contiguous_pairs_sql() -> str:
    """DuckDB SQL for the pairs formed only inside runs of adjacent rows."""
    return """
WITH r AS (
  SELECT *, sum(brk) OVER (PARTITION BY file ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM (SELECT *, CASE WHEN lag(station) OVER w IS NOT DISTINCT FROM station
                        AND lag(obs_date) OVER w IS NOT DISTINCT FROM obs_date
                        AND lag(seq) OVER w IS NOT NULL THEN 0 ELSE 1 END AS brk
        FROM observations WINDOW w AS (PARTITION BY file ORDER BY seq))
), t AS (
  SELECT * FROM r WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL
), m AS (
  SELECT *, max(CASE WHEN element = 'TMAX' THEN seq END)
            OVER (PARTITION BY file, run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tmax_seq
  FROM t
)
SELECT m.obs_date, x.value AS tmax, m.value AS tmin FROM m JOIN t x ON x.seq = m.tmax_seq WHERE m.element = 'TMIN'
"""


CONTIGUOUS_RECORDS_DAILY_MEAN_RANGE_SQL = f"""
SELECT obs_date, sum(tmax - tmin) / (10.0 * count(*)) AS mean_range, count(*)::BIGINT AS n_pairs
FROM ({contiguous_pairs_sql()}) GROUP BY obs_date
"""


def duplicate_reading_runs(obs: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Readings re-sent back to back within a station-day.

    Runs of adjacent rows (in ``seq`` order) with equal element and value,
    null values equal; one row per run of two or more:
    (station, obs_date, first_seq, element, value, n_rows).
    """
    runs = label_runs(obs, ["element", "value"], ["seq"], list(STATION_DAY), "_run", chunk_rows)
    # Element and value are constant within a run (nulls equal), so they join
    # the group key and the aggregate stays a hash aggregate.
    grouped = runs.groupBy(*STATION_DAY, "_run", "element", "value").agg(
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    out = grouped.where(F.col("n_rows") >= 2)
    return out.select(*STATION_DAY, "first_seq", "element", "value", "n_rows")


DUPLICATE_READING_RUNS_SQL = """
WITH f AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NOT NULL
                  AND lag(element) OVER w IS NOT DISTINCT FROM element
                  AND lag(value) OVER w IS NOT DISTINCT FROM value THEN 0 ELSE 1 END AS brk
  FROM observations WINDOW w AS (PARTITION BY station, obs_date ORDER BY seq)
), r AS (
  SELECT *, sum(brk) OVER (PARTITION BY station, obs_date ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM f
)
SELECT station, obs_date, min(seq) AS first_seq, any_value(element) AS element, any_value(value) AS value,
       count(*)::BIGINT AS n_rows
FROM r GROUP BY station, obs_date, run_id HAVING count(*) >= 2
"""


def readings_per_record_histogram(obs: DataFrame) -> DataFrame:
    """How many station-days have each number of readings: (value, freq)."""
    per_day = obs.groupBy(*STATION_DAY).agg(F.count(F.lit(1)).alias("value"))
    return per_day.groupBy("value").agg(F.count(F.lit(1)).alias("freq"))


READINGS_PER_RECORD_HISTOGRAM_SQL = """
SELECT n AS value, count(*)::BIGINT AS freq
FROM (SELECT count(*)::BIGINT AS n FROM observations GROUP BY station, obs_date) GROUP BY n
"""


def file_order_pairs(lines: DataFrame, order: Sequence[str] = ("line_no",), within: Sequence[str] = ("file",),
                     chunk_rows: int | None = None) -> DataFrame:
    """Pairs by one scan state per file, as a line-by-line mapper forms them.

    The state is the latest exact TMAX line of the file (station, date and
    value).  A TMIN pairs with it when both station and date match, else it
    gives nothing; other elements leave the state alone and it is never
    cleared.  Output: (station, obs_date, tmax, tmin) per pair.
    """
    temps = _temperatures(lines)
    state = F.when(
        F.col("element") == "TMAX",
        F.struct(F.col("station").alias("s"), F.col("obs_date").alias("d"), F.col("value").alias("v")),
    )
    scanned = ordered_scan(temps, list(within), list(order), lasts={"_state": (state, True)}, chunk_rows=chunk_rows)
    match = (
        (F.col("element") == "TMIN")
        & (F.col("_state.s") == F.col("station"))
        & (F.col("_state.d") == F.col("obs_date"))
    )
    return scanned.where(match).select(
        "station", "obs_date", F.col("_state.v").alias("tmax"), F.col("value").alias("tmin")
    )


def station_element_coverage(obs: DataFrame) -> DataFrame:
    """Per station, on how many days it reported usable temperatures.

    Output: (station, n_days, n_tmax_days, n_tmin_days, n_paired_days).
    ``n_days`` counts dates with any row; the others count dates with a
    non-null exact TMAX, TMIN, or both.  Stations whose means rest on few
    paired days stand out.  Two hash aggregates, both partially aggregated
    before their shuffle.
    """
    is_max = (F.col("element") == "TMAX") & F.col("value").isNotNull()
    is_min = (F.col("element") == "TMIN") & F.col("value").isNotNull()
    days = obs.groupBy(*STATION_DAY).agg(
        F.max(is_max.cast("int")).alias("_max"), F.max(is_min.cast("int")).alias("_min")
    )
    return days.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("_max").cast("bigint").alias("n_tmax_days"),
        F.sum("_min").cast("bigint").alias("n_tmin_days"),
        F.sum(F.col("_max") * F.col("_min")).cast("bigint").alias("n_paired_days"),
    )


STATION_ELEMENT_COVERAGE_SQL = """
SELECT station, count(*)::BIGINT AS n_days, sum(mx)::BIGINT AS n_tmax_days, sum(mn)::BIGINT AS n_tmin_days,
       sum(mx * mn)::BIGINT AS n_paired_days
FROM (SELECT station, obs_date,
             max(CASE WHEN element = 'TMAX' AND value IS NOT NULL THEN 1 ELSE 0 END) AS mx,
             max(CASE WHEN element = 'TMIN' AND value IS NOT NULL THEN 1 ELSE 0 END) AS mn
      FROM observations GROUP BY station, obs_date)
GROUP BY station
"""


def late_readings(obs: DataFrame, order: Sequence[str] = ("seq",), chunk_rows: int | None = None) -> DataFrame:
    """Station-days whose readings arrive after the station already sent a later date.

    A reading is late when its obs_date is below the largest obs_date among
    the station's earlier rows in load order (dates compare as stored
    strings).  One row per station-day with late readings:
    (station, obs_date, n_late, first_late_seq, newest_before), where
    ``newest_before`` is the newest date sent before its first late reading.
    Such station-days are the ones a stream must still fold into old dates.
    """
    order = list(order)
    rows = obs.select("station", "obs_date", *order)
    scanned = ordered_scan(rows, ["station"], order, maxes={"_newest": (F.col("obs_date"), False)}, chunk_rows=chunk_rows)
    late = scanned.where(F.col("obs_date") < F.col("_newest"))
    first = F.min(F.struct(*[F.col(o) for o in order], F.col("_newest").alias("_n")))
    grouped = late.groupBy(*STATION_DAY).agg(F.count(F.lit(1)).alias("n_late"), first.alias("_first"))
    return grouped.select(
        *STATION_DAY,
        "n_late",
        *[F.col(f"_first.{o}").alias(f"first_late_{o}") for o in order],
        F.col("_first._n").alias("newest_before"),
    )


LATE_READINGS_SQL = """
SELECT station, obs_date, count(*)::BIGINT AS n_late, min(seq) AS first_late_seq, arg_min(newest, seq) AS newest_before
FROM (SELECT station, obs_date, seq,
             max(obs_date) OVER (PARTITION BY station ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM observations)
WHERE obs_date < newest
GROUP BY station, obs_date
"""
