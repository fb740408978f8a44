"""Daily highs and lows of stations as series: gaps filled, and the day on which a series jumped.

Readings are first reduced to one row per station-day, so a window over a
station's series holds at most one row per calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.operators.climate import calendar_date, measured


def daily_extremes(obs: DataFrame) -> DataFrame:
    """Largest TMAX and smallest TMIN of each station and real date: (station, day, high, low), in tenths of degrees."""
    of = {e: F.when(F.col("element") == e, F.col("value")) for e in ("TMAX", "TMIN")}
    real = measured(obs).where(F.col("element").isin(*of)).withColumn("day", calendar_date()).where("day is not null")
    return real.groupBy("station", "day").agg(F.max(of["TMAX"]).alias("high"), F.min(of["TMIN"]).alias("low"))


def complete_daily_series(obs: DataFrame) -> DataFrame:
    """One row per station and date from its first to its last: (station, obs_date, high, high_filled, low, low_filled).

    Missing highs lie on the straight line between the nearest ones before and after, and
    so do lows.  Before the first and after the last one they stay null.
    """
    station = Window.partitionBy("station")
    along, back = station.orderBy("day"), station.orderBy(F.desc("day"))
    so_far, later = along.rowsBetween(Window.unboundedPreceding, Window.currentRow), back.rowsBetween(Window.unboundedPreceding, -1)
    columns = ("high", "low")

    def nearest(column: str, window: Window) -> Column:
        return F.last(F.when(F.col(column).isNotNull(), F.struct("day", (F.col(column) / 10).alias("value"))), ignorenulls=True).over(window)

    # Each date's neighbours are found among the days with readings; the dates between are only added at the end.
    until = F.coalesce(F.date_sub(F.lead("day").over(along), 1), "day")
    around = daily_extremes(obs).withColumns({"until": until} | {f"{c}_before": nearest(c, so_far) for c in columns}).withColumns(
        {f"{c}_after": nearest(c, later) for c in columns}
    )
    every = around.withColumn("date", F.explode(F.sequence("day", "until")))

    def filled(column: str) -> list[Column]:
        a, b = F.col(f"{column}_before"), F.col(f"{column}_after")
        known = (F.col("date") == F.col("day")) & F.col(column).isNotNull()
        share = F.datediff("date", a["day"]) / F.datediff(b["day"], a["day"])
        value = F.when(known, F.col(column) / 10).otherwise(a["value"] + (b["value"] - a["value"]) * share)
        return [value.alias(column), (~known & a.isNotNull() & b.isNotNull()).alias(f"{column}_filled")]

    return every.select("station", F.date_format("date", "yyyyMMdd").alias("obs_date"), *filled("high"), *filled("low"))


_EXTREMES_SQL = """
SELECT station, strptime(obs_date, '%Y%m%d')::DATE AS day, max(value) FILTER (element = 'TMAX') AS high, min(value) FILTER (element = 'TMIN') AS low
FROM observations
WHERE element IN ('TMAX', 'TMIN') AND value <> -9999 AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
GROUP BY ALL
"""

COMPLETE_DAILY_SERIES_SQL = f"""
WITH d AS ({_EXTREMES_SQL}),
s AS (SELECT station, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d GROUP BY station),
h AS (SELECT station, day, high / 10 AS v, lead(day) OVER w AS next, lead(high / 10) OVER w AS w FROM d WHERE high IS NOT NULL
      WINDOW w AS (PARTITION BY station ORDER BY day)),
l AS (SELECT station, day, low / 10 AS v, lead(day) OVER w AS next, lead(low / 10) OVER w AS w FROM d WHERE low IS NOT NULL
      WINDOW w AS (PARTITION BY station ORDER BY day))
SELECT s.station, strftime(s.day, '%Y%m%d') AS obs_date,
       CASE WHEN s.day = h.day THEN h.v ELSE h.v + (h.w - h.v) * (s.day - h.day) / (h.next - h.day) END AS high,
       coalesce(s.day > h.day AND h.next IS NOT NULL, false) AS high_filled,
       CASE WHEN s.day = l.day THEN l.v ELSE l.v + (l.w - l.v) * (s.day - l.day) / (l.next - l.day) END AS low,
       coalesce(s.day > l.day AND l.next IS NOT NULL, false) AS low_filled
FROM s ASOF LEFT JOIN h ON s.station = h.station AND s.day >= h.day ASOF LEFT JOIN l ON s.station = l.station AND s.day >= l.day
"""


def station_breaks(obs: DataFrame, min_days: int = 30) -> DataFrame:
    """Where each station's daily range most likely jumped: (station, n_days, break_date, mean_before, mean_after, statistic).

    The break splits the series so that the means before and after it lie as far from the overall mean
    as possible, for their numbers of days (the standard normal homogeneity test).  Of equal splits the
    earliest counts.  Sums are of whole tenths of degrees, hence exact, and equal splits come out equal.
    """
    days = daily_extremes(obs).select("station", "day", (F.col("high") - F.col("low")).alias("range")).where("range is not null")
    station = Window.partitionBy("station")
    along = station.orderBy("day")
    splits = days.withColumns({
        "n": F.count("*").over(station), "total": F.sum("range").over(station), "squares": F.sum(F.col("range") * F.col("range")).over(station),
        "k": F.row_number().over(along) - 1, "before": F.sum("range").over(along.rowsBetween(Window.unboundedPreceding, -1)),
    }).where((F.col("k") > 0) & (F.col("n") >= min_days))
    n, k, total, before = (F.col(c) for c in ("n", "k", "total", "before"))
    apart = n * before - k * total
    splits = splits.withColumn("gain", apart * apart / (k * (n - k)))
    best = splits.groupBy("station", "n", "total", "squares").agg(F.max(F.struct("gain", (-k).alias("earliest"), "k", "before", "day")).alias("best"))
    spread = n * F.col("squares") - total * total
    return best.where(spread > 0).select("station", "n", "total", "squares", "best.*").select(
        "station", n.alias("n_days"), F.date_format("day", "yyyyMMdd").alias("break_date"),
        (before / k / 10).alias("mean_before"), ((total - before) / (n - k) / 10).alias("mean_after"),
        (F.col("gain") * (n - 1) / spread).alias("statistic"),
    )


STATION_BREAKS_SQL = f"""
WITH r AS (SELECT station, day, high - low AS x FROM ({_EXTREMES_SQL}) WHERE high IS NOT NULL AND low IS NOT NULL),
s AS (SELECT *, count(*) OVER a AS n, avg(x) OVER a AS m, stddev_samp(x) OVER a AS s, row_number() OVER b - 1 AS k,
             avg(x) OVER (b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m1, avg(x) OVER (b ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS m2
      FROM r WINDOW a AS (PARTITION BY station), b AS (PARTITION BY station ORDER BY day))
SELECT station, n AS n_days, strftime(day, '%Y%m%d') AS break_date, m1 / 10 AS mean_before, m2 / 10 AS mean_after,
       k * ((m1 - m) / s) ** 2 + (n - k) * ((m2 - m) / s) ** 2 AS statistic
FROM s WHERE k > 0 AND n >= 30 AND s > 0
QUALIFY row_number() OVER (PARTITION BY station ORDER BY round(statistic, 9) DESC, k) = 1
"""
