"""Parsing raw weather CSV lines into typed long-format observations.

Lines are ``station,date,element,value[,mflag,qflag,sflag,obs_time]`` with no
header, no quoting and often only the first four fields.  The CSV reader is
not used: with a fixed eight-column schema it flags every valid four-field
line as corrupt, and under ANSI mode a bad cast throws.  Instead each line
is split at every comma and the value is checked against a number pattern
before it is cast, all in built-in expressions.

A line is malformed when it has fewer than four fields (reason ``short``,
empty lines included), or when its element is exactly TMAX or TMIN and its
value is not a decimal number (reason ``bad_value``).  Other elements may
carry any value; it becomes null when it is not a number.  Header lines,
flags, sentinels and odd dates all pass: there is no quality filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.operators.weather import TEMPERATURE_ELEMENTS

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent.  Surrounding spaces are trimmed before matching.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

SHORT, BAD_VALUE = "short", "bad_value"


def _reason(line: Column) -> Column:
    fields = F.split(line, ",", -1)
    is_number = F.trim(F.get(fields, 3)).rlike(NUMBER_PATTERN)
    return F.when(F.size(fields) < 4, F.lit(SHORT)).when(
        F.get(fields, 2).isin(*TEMPERATURE_ELEMENTS) & ~is_number, F.lit(BAD_VALUE)
    )


def _typed(line: Column) -> list[Column]:
    fields = F.split(line, ",", -1)
    raw_value = F.trim(F.get(fields, 3))
    return [
        F.get(fields, 0).alias("station"),
        F.get(fields, 1).alias("obs_date"),
        F.get(fields, 2).alias("element"),
        F.when(raw_value.rlike(NUMBER_PATTERN), raw_value.try_cast("double")).alias("value"),
    ]


def parse_weather_lines(
    lines: DataFrame,
    on_malformed: str = "fail",
    line: str = "line",
    keep: Sequence[str] = ("file", "line_no"),
) -> DataFrame:
    """Typed observations: (*keep, station, obs_date, element, value).

    ``on_malformed="drop"`` leaves malformed lines out; ``"fail"`` stops the
    job at the first one, naming it.  In ``"fail"`` mode every parsed field
    is read from the line through the check, so no later filter can skip it.
    ``keep`` columns, typically the file and line number, pass through and
    give the load order.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    raw = F.col(line)
    if on_malformed == "drop":
        return lines.where(_reason(raw).isNull()).select(*keep, *_typed(raw))
    where = F.concat_ws(":", *[F.col(k).cast("string") for k in keep]) if keep else raw
    message = F.concat(F.lit("malformed weather line ("), _reason(raw), F.lit(") at "), where)
    checked = F.when(_reason(raw).isNotNull(), F.raise_error(message)).otherwise(raw)
    return lines.select(*keep, *_typed(checked))


READ_OBSERVATIONS_SQL = r"""
SELECT file, line_no, f[1] AS station, f[2] AS obs_date, f[3] AS element,
       CASE WHEN regexp_full_match(trim(f[4], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN trim(f[4], ' ')::DOUBLE END AS value
FROM (SELECT file, line_no, string_split(line, ',') AS f FROM weather_lines)
WHERE len(f) >= 4
  AND NOT (f[3] IN ('TMAX', 'TMIN')
           AND NOT regexp_full_match(trim(f[4], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
"""


def quarantine_weather_lines(lines: DataFrame, line: str = "line", keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """The malformed lines, unchanged, with their reason: (*keep, line, reason).

    Together with ``parse_weather_lines(..., "drop")`` every line lands in
    exactly one of the two outputs.
    """
    reasoned = lines.select(*keep, line, _reason(F.col(line)).alias("reason"))
    return reasoned.where(F.col("reason").isNotNull())


QUARANTINE_WEATHER_LINES_SQL = r"""
SELECT file, line_no, line,
       CASE WHEN len(f) < 4 THEN 'short' ELSE 'bad_value' END AS reason
FROM (SELECT file, line_no, line, string_split(line, ',') AS f FROM weather_lines)
WHERE len(f) < 4
   OR (f[3] IN ('TMAX', 'TMIN')
       AND NOT regexp_full_match(trim(f[4], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
"""


def split_weather_lines(lines: DataFrame, line: str = "line", keep: Sequence[str] = ("file", "line_no")):
    """Both outputs of one validation: (typed rows, quarantined rows)."""
    return parse_weather_lines(lines, "drop", line, keep), quarantine_weather_lines(lines, line, keep)
