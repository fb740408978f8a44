"""Structured Streaming versions of the corpus, weather and trial reports.

Every query reads a folder of Parquet files as an unbounded stream, keeps
its state in the checkpoint folder and writes a result table that is
current after each micro-batch (see ``loomstat.streaming.snapshots``).
After a stop, starting the same query with the same checkpoint resumes at
the first unprocessed file; no row is lost or counted twice.

* Word and letter counts need no state: each batch adds its own counts to the
  result, which is merged when read (see ``loomstat.streaming.merged``).
* The vocabulary by length deduplicates words in the state store and publishes
  its at most few hundred rows as a new version.
* Daily mean ranges need the pairing of TMIN with the latest earlier TMAX of
  the station-day, whichever batch either arrives in.  A state
  (``applyInPandasWithState``) holds the TMAX and TMIN readings of a month for a share
  of the stations; each batch emits only the changes of station-days' totals,
  which are added to the per-date result.
* Trials of random draws keep each stream's open sum in state and emit a
  trial when it closes.  Draws that arrive ahead of a gap wait in state
  until the gap is filled, so arrival order does not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loomstat.functions.text import lowercase_words
from loomstat.operators import text as X
from loomstat.operators.weather import TEMPERATURE_ELEMENTS, station_continents
from loomstat.sources.observations import parse_weather_lines, quarantine_weather_lines
from loomstat.tasks import ship_with_tasks

# The fold and state functions below run in Python tasks; shipping them with
# the task means executors need not have this package installed.
ship_with_tasks(__name__)


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """The Parquet files arriving in ``source_dir`` as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _start(df: DataFrame, checkpoint: str, mode: str, on_batch, available_now: bool, name: str | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- counters

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
LETTER_COUNTS = T.StructType([T.StructField("letter", T.StringType()), T.StructField("n", T.LongType())])
LENGTH_COUNTS = T.StructType([T.StructField("word_len", T.IntegerType()), T.StructField("n_words", T.LongType())])


# ------------------------------------------------------- daily mean ranges

# The stations of a month are dealt to this many states. A state of one station-day, or of one
# date, would cost more to call than to fold. Streams with a checkpoint rely on this number.
STATION_SHARES = 16
_READING = np.dtype([("station", "i4"), ("date", "i4"), ("seq", "i8"), ("value", "f8"), ("is_max", "?")])
# `readings` are the bytes of an array of _READING, whose `station` and `date` are places in `stations` and `dates`.
_READINGS_STATE = T.StructType(
    [
        T.StructField("stations", T.ArrayType(T.StringType())),
        T.StructField("dates", T.ArrayType(T.StringType())),
        T.StructField("readings", T.BinaryType()),
    ]
)
_PAIR_DELTAS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("d_total", T.DoubleType()),
        T.StructField("d_n", T.LongType()),
    ]
)
DAILY_SUMS = T.StructType(
    [T.StructField("obs_date", T.StringType()), T.StructField("total", T.DoubleType()), T.StructField("n_pairs", T.LongType())]
)
CONTINENT_SUMS = T.StructType(
    [
        T.StructField("continent", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("n_pairs", T.LongType()),
    ]
)


def fold_pairs(readings: np.ndarray, n_stations: int, n_dates: int) -> tuple[np.ndarray, np.ndarray]:
    """The sum of tmax - tmin and the number of pairs by station and date, from readings sorted by station, date and load order."""
    day, value, is_max = readings["station"].astype("i8") * n_dates + readings["date"], readings["value"], readings["is_max"]
    latest = np.maximum.accumulate(np.where(is_max, np.arange(len(readings)), -1))
    paired = ~is_max & (latest >= 0) & (day[latest] == day)
    of, n_days = day[paired], n_stations * n_dates
    return np.bincount(of, value[latest[paired]] - value[paired], n_days), np.bincount(of, minlength=n_days)


def _places(names: list, column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Each value's place in ``names``, to which new values are added."""
    codes, longer = pd.factorize(np.concatenate([np.array(names, object), column.to_numpy(object)]), use_na_sentinel=False)
    return codes[len(names):], longer


def _update_month(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a month's readings; emit how the pair totals of its station-days change."""
    old_stations, old_dates, stored = state.get if state.exists else ([], [], b"")
    old = np.frombuffer(stored, _READING)
    rows = pd.concat(list(batches), ignore_index=True)
    new = np.empty(len(rows), _READING)
    new["station"], stations = _places(old_stations, rows["station"])
    new["date"], dates = _places(old_dates, rows["obs_date"])
    for column in ("seq", "value", "is_max"):
        new[column] = rows[column]
    readings = np.concatenate([old, new])
    readings = readings[np.lexsort((readings["seq"], readings["date"], readings["station"]))]
    state.update((stations.tolist(), dates.tolist(), readings.tobytes()))
    (total, n), (old_total, old_n) = (fold_pairs(r, len(stations), len(dates)) for r in (readings, old))
    changed = np.flatnonzero((total != old_total) | (n != old_n))
    station, date = np.divmod(changed, len(dates))
    yield pd.DataFrame(
        {"station": stations[station], "obs_date": dates[date], "d_total": (total - old_total)[changed], "d_n": (n - old_n)[changed]}
    )


def station_day_pair_deltas(observations: DataFrame) -> DataFrame:
    """Stream of changes to each station-day's pair total and count.

    Pairs are TMIN with the latest earlier TMAX by ``seq`` within the
    station-day, recomputed from the state whenever new readings arrive, so
    a late or out-of-order reading corrects earlier pairs.
    """
    temps = observations.where(F.col("element").isin(*TEMPERATURE_ELEMENTS) & F.col("value").isNotNull())
    month = F.substring("obs_date", 1, 6).alias("month")
    share = F.pmod(F.xxhash64("station"), F.lit(STATION_SHARES)).alias("share")
    is_max = (F.col("element") == "TMAX").alias("is_max")
    return temps.select("station", "obs_date", month, share, "seq", "value", is_max).groupBy("month", "share").applyInPandasWithState(
        _update_month, _PAIR_DELTAS, _READINGS_STATE, "append", GroupStateTimeout.NoTimeout
    )


def _as_sums(deltas: DataFrame) -> DataFrame:
    return deltas.withColumnsRenamed({"d_total": "total", "d_n": "n_pairs"})


def _start_with_readings(deltas: DataFrame, checkpoint: str, on_batch, available_now: bool) -> StreamingQuery:
    """Start a stream of pair totals with no more state partitions than the cluster has cores.

    Each partition of the state starts Python anew for every batch, which costs more than
    folding its few states.  Spark keeps the number in the checkpoint.
    """
    conf, setting = deltas.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(setting)
    conf.set(setting, str(min(int(usual), deltas.sparkSession.sparkContext.defaultParallelism)))
    try:
        return _start(_as_sums(deltas), checkpoint, "append", on_batch, available_now, None)
    finally:
        conf.set(setting, usual)


# ------------------------------------------------------ observation ingest

TYPED_OBSERVATIONS = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


# ------------------------------------------------------------ draw trials

_TRIAL_STATE = T.StructType(
    [
        T.StructField("next_draw", T.LongType()),
        T.StructField("open_sum", T.DoubleType()),
        T.StructField("open_n", T.LongType()),
        T.StructField("runs", T.LongType()),
        T.StructField("pending_draws", T.ArrayType(T.LongType())),
        T.StructField("pending_values", T.ArrayType(T.DoubleType())),
    ]
)
TRIALS = T.StructType(
    [
        T.StructField("stream_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)


def _trial_updater(threshold: float):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            next_draw, s, n, runs, pend_d, pend_v = state.get
            pending: dict[int, Any] = dict(zip(pend_d, pend_v))
        else:
            next_draw, s, n, runs, pending = 0, 0.0, 0, 0, {}
        for pdf in batches:
            pending.update(zip(pdf["draw_no"].tolist(), pdf["u"].tolist()))
        out_run, out_n, out_total = [], [], []
        while next_draw in pending:
            s += pending.pop(next_draw)
            n += 1
            next_draw += 1
            if s > threshold:
                runs += 1
                out_run.append(runs)
                out_n.append(n)
                out_total.append(s)
                s, n = 0.0, 0
        keys = sorted(pending)
        state.update((next_draw, s, n, runs, keys, [pending[k] for k in keys]))
        if out_run:
            yield pd.DataFrame({"stream_id": [key[0]] * len(out_run), "run_id": out_run, "n_rows": out_n, "total": out_total})

    return update
