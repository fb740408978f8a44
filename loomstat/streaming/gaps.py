"""Watch arriving observation files for stations that fall silent.

Of each station the state keeps the list of its reporting spans: first and last day of
each stretch of dates that are at most ``max_days`` apart.  A new date
starts a span, extends one, or joins two; dates inside a span change nothing.  The gaps are what lies
between the spans, so the state grows with the number of gaps and not with that of
readings.  Stations share a state by their hash, since a call per station would take longer than its work.  When a late date shortens, splits or removes a gap, the batch
takes the old gap back and adds the new ones (see ``loomstat.streaming.merged``).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loomstat.streaming.merged import MergedTable
from loomstat.streaming.queries import _start, read_stream
from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

MAX_DAYS = 7

# Streams with a checkpoint rely on this number of states.
STATION_SHARES = 256

# One entry per span.
_SPANS = T.StructType(
    [
        T.StructField("stations", T.ArrayType(T.StringType())),
        T.StructField("firsts", T.ArrayType(T.IntegerType())),
        T.StructField("lasts", T.ArrayType(T.IntegerType())),
    ]
)
GAP_CHANGES = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("last_day", T.IntegerType()),
        T.StructField("next_day", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)


def join_spans(spans: Iterable[tuple[int, int]], max_days: int) -> list[tuple[int, int]]:
    """Spans in order, with those at most ``max_days`` apart joined."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if joined and first - joined[-1][1] <= max_days:
            joined[-1] = joined[-1][0], max(last, joined[-1][1])
        else:
            joined.append((first, last))
    return joined


def gaps_between(spans: list[tuple[int, int]]) -> set[tuple[int, int]]:
    """The last day before and the first day after each gap."""
    return {(last, first) for (_, last), (first, _) in zip(spans, spans[1:])}


def _spans_updater(max_days: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spans: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for station, *span in zip(*state.get) if state.exists else ():
            spans[station].append(tuple(span))
        days = defaultdict(set)
        for batch in batches:
            for station, day in zip(batch["station"].tolist(), batch["day"].tolist()):
                days[station].add(day)
        changes = []
        for station, reported in days.items():
            before = spans[station]
            spans[station] = after = join_spans([*before, *((d, d) for d in reported)], max_days)
            old, new = gaps_between(before), gaps_between(after)
            changes += [(station, *gap, -1) for gap in old - new] + [(station, *gap, 1) for gap in new - old]
        rows = [(station, *span) for station, joined in spans.items() for span in joined]
        state.update(tuple(list(column) for column in zip(*rows)))
        if changes:
            yield pd.DataFrame(changes, columns=GAP_CHANGES.fieldNames())

    return update


def calendar_day(obs_date: str) -> Column:
    """Days since 1970 of a date written as ``yyyyMMdd``; null for anything else."""
    return F.when(F.col(obs_date).rlike("^[0-9]{8}$"), F.unix_date(F.try_to_date(obs_date, "yyyyMMdd")))


def _distinct_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def start_reporting_gaps(
    spark: SparkSession, source_dir: str, schema: T.StructType, output_dir: str, checkpoint: str,
    max_days: int = MAX_DAYS, available_now: bool = True, files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep a table of the gaps of more than ``max_days`` between successive reporting dates of each station.

    Every row with a calendar date counts, whatever it measures, and however late it arrives.
    Repeated dates are dropped before rows are sent to their station's state.
    """
    days = read_stream(spark, source_dir, schema, files_per_batch).select("station", calendar_day("obs_date").alias("day"))
    changes = (
        days.where("day is not null").mapInArrow(_distinct_in_batch, "station string, day int")
        .withColumn("share", F.pmod(F.xxhash64("station"), F.lit(STATION_SHARES))).groupBy("share")
        .applyInPandasWithState(_spans_updater(max_days), GAP_CHANGES, _SPANS, "append", GroupStateTimeout.NoTimeout)
    )
    table = _gap_table(spark, output_dir)
    return _start(changes, checkpoint, "append", table.add, available_now, None)


def _gap_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, GAP_CHANGES, {"n": F.sum})


def read_reporting_gaps(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current gaps: (station, last_date, next_date, n_missing), dates as ``yyyyMMdd``."""
    gaps = _gap_table(spark, output_dir).read().where("n > 0")
    last_date, next_date = (F.date_format(F.date_from_unix_date(c), "yyyyMMdd").alias(f"{c[:4]}_date") for c in ("last_day", "next_day"))
    return gaps.select("station", last_date, next_date, (F.col("next_day") - F.col("last_day") - 1).alias("n_missing"))
