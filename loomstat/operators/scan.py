"""Running computations along an ordered key, split so no key overloads a task.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one
task.  A file, a station or a random stream can hold a large share of all
rows, so the operators here cut such hot keys into chunks of about
``chunk_rows`` rows and run the window per chunk.  A small table with one
row per chunk then carries each chunk's total (or latest value) forward to
the chunks after it, and a join adds that carry to every row.

Chunking is decided from a per-key row count: keys at or below
``chunk_rows`` stay whole, hot keys are cut by equal-width ranges of the
last order column (earlier order columns, such as a file name, split them
further).  The number of hot keys is at most ``rows / chunk_rows``, which
bounds the table of hot keys that is joined back.  Results do not depend on
the chunking; only the balance of the tasks does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CHUNK_ROWS = 4_000_000
# Session setting that overrides the default chunk size for every operator.
CHUNK_ROWS_CONF = "spark.loomstat.chunkRows"


def chunk_size(df: DataFrame, chunk_rows: int | None) -> int:
    """``chunk_rows`` if given, else the session setting, else the default."""
    if chunk_rows is not None:
        return int(chunk_rows)
    return int(df.sparkSession.conf.get(CHUNK_ROWS_CONF, str(DEFAULT_CHUNK_ROWS)))


def order_number(df: DataFrame, column: str) -> Column:
    """A number that never decreases along ``column``, whatever its type; texts count by their first six bytes."""
    kind = df.schema[column].dataType
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp"))
    if isinstance(kind, T.DateType):
        return F.unix_date(column)
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.conv(F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("bigint")
    return F.col(column)


def assign_chunks(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    chunk_rows: int | None = None,
    bucket_by: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """Add chunk columns that cut hot keys into ordered pieces.

    Returns the frame and the names of the chunk columns.  Ordering rows by
    ``(*by, *chunk columns)`` agrees with ordering them by ``(*by, *order)``.
    A boolean ``_hot`` column marks the rows of cut keys; every other key is
    one chunk.  Ranges are cut on the last order column, or on ``bucket_by``:
    a numeric column that never decreases along ``order`` (for a text order,
    a number made from its first characters).
    """
    by, order = list(by), list(order)
    chunk_rows = chunk_size(df, chunk_rows)
    if bucket_by is not None:
        last, prefix = F.col(bucket_by), []
    else:
        last, prefix = order_number(df, order[-1]), order[:-1]
    hot = (
        df.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(last).alias("_lo"), F.max(last).alias("_hi"))
        .where(F.col("_rows") > chunk_rows)
        .select(*by, "_lo", "_hi", F.ceil(F.col("_rows") / F.lit(chunk_rows)).alias("_parts"))
    )
    # At most rows / chunk_rows keys pass the filter, a bound that holds
    # whatever the data.  Adaptive execution would measure the aggregate
    # before that filter and shuffle the whole input for a sort-merge join,
    # so the small table is broadcast explicitly.
    tagged = join_null_safe(df, F.broadcast(hot), by).withColumn("_hot", F.col("_parts").isNotNull())
    is_hot = F.col("_hot")
    width = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double")
    bucket = F.floor((last - F.col("_lo")).cast("double") * F.col("_parts") / width)
    chunk_cols = []
    for i, p in enumerate(prefix):
        tagged = tagged.withColumn(f"_chunk{i}", F.when(is_hot, F.col(p)))
        chunk_cols.append(f"_chunk{i}")
    tagged = tagged.withColumn("_chunk", F.when(is_hot, bucket).otherwise(F.lit(0)).cast("bigint"))
    chunk_cols.append("_chunk")
    return tagged.drop("_lo", "_hi", "_parts"), chunk_cols


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with null equal to null; the keys appear once."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])


def _join_carry(rows: DataFrame, carry: DataFrame, keys: Sequence[str], n_chunk_cols: int) -> DataFrame:
    """Left-join the per-chunk carry on the chunk keys, null-safe.

    With a single order column a hot key of r rows has at most
    ``r / chunk_rows + 1`` chunks, so the carry table has at most
    ``2 * rows / chunk_rows`` rows and is broadcast.  With more order
    columns its size also depends on the distinct leading values, and
    adaptive execution picks the join from its measured size.
    """
    if n_chunk_cols == 1:
        carry = F.broadcast(carry)
    return join_null_safe(rows, carry, keys)


def deal_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into as many partitions as the session has set for shuffles.

    Left to itself, adaptive execution merges partitions until a task reads 64 MB of
    compressed rows.  Sorted for a window they take some 15 times as much memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def ordered_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, tuple[Column, bool]] | None = None,
    chunk_rows: int | None = None,
    maxes: Mapping[str, tuple[Column, bool]] | None = None,
    bucket_by: str | None = None,
) -> DataFrame:
    """Add running aggregates along ``order`` within each ``by`` key.

    ``sums`` maps a new column to an expression whose running sum, over the
    rows at or before the current one, it receives.  ``lasts`` maps a new
    column to ``(expression, inclusive)``: the latest non-null value of the
    expression at or before (``inclusive``) or strictly before the current
    row.  ``maxes`` works the same way for the running maximum.  ``order``
    must be unique within a key; ``bucket_by`` is passed to ``assign_chunks``.
    """
    by, order = list(by), list(order)
    sums, lasts, maxes = dict(sums or {}), dict(lasts or {}), dict(maxes or {})
    if not by:
        df, by = df.withColumn("_all", F.lit(0)), ["_all"]
    chunked, chunk_cols = assign_chunks(df, by, order, chunk_rows, bucket_by)
    part = by + chunk_cols
    inclusive = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exclusive = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    local = deal_out(chunked, part)
    for name, expr in sums.items():
        local = local.withColumn(f"_v_{name}", expr).withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(inclusive))
    for name, (expr, incl) in lasts.items():
        local = local.withColumn(f"_v_{name}", expr).withColumn(
            f"_l_{name}", F.last(f"_v_{name}", ignorenulls=True).over(inclusive if incl else exclusive)
        )
    for name, (expr, incl) in maxes.items():
        local = local.withColumn(f"_v_{name}", expr).withColumn(
            f"_l_{name}", F.max(f"_v_{name}").over(inclusive if incl else exclusive)
        )

    # One row per chunk of a hot key: its total, or its latest non-null value.
    # Other keys are a single chunk and need no carry.
    stamp = [F.col(c) for c in order]
    chunk_aggs = [F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums]
    chunk_aggs += [
        F.max(F.when(F.col(f"_v_{n}").isNotNull(), F.struct(*stamp, F.col(f"_v_{n}").alias("_val")))).alias(f"_t_{n}")
        for n in lasts
    ]
    chunk_aggs += [F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes]
    chunks = local.where(F.col("_hot")).groupBy(*part).agg(*chunk_aggs)
    before = Window.partitionBy(*by).orderBy(*chunk_cols).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum(f"_t_{n}").over(before).alias(f"_c_{n}") for n in sums]
    carry_cols += [F.last(f"_t_{n}._val", ignorenulls=True).over(before).alias(f"_c_{n}") for n in lasts]
    carry_cols += [F.max(f"_t_{n}").over(before).alias(f"_c_{n}") for n in maxes]
    carry = chunks.select(*part, *carry_cols)

    out = _join_carry(local, carry, part, len(chunk_cols))
    for n in sums:
        out = out.withColumn(n, F.col(f"_l_{n}") + F.coalesce(F.col(f"_c_{n}"), F.lit(0)))
    for n in lasts:
        out = out.withColumn(n, F.coalesce(F.col(f"_l_{n}"), F.col(f"_c_{n}")))
    for n in maxes:
        out = out.withColumn(n, F.greatest(F.col(f"_l_{n}"), F.col(f"_c_{n}")))
    helpers = [f"_{k}_{n}" for n in [*sums, *lasts, *maxes] for k in ("v", "l", "c")]
    return out.drop(*helpers, *chunk_cols, "_all", "_hot")


def label_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    by: Sequence[str] = (),
    name: str = "run_id",
    chunk_rows: int | None = None,
) -> DataFrame:
    """Number the maximal runs of adjacent rows with equal ``keys``.

    Within each ``by`` group, rows in ``order`` whose ``keys`` equal those of
    the row before (nulls equal to nulls) continue its run; any other row
    opens a new one.  ``name`` receives the 1-based run number.

    One window pass finds the starts inside each chunk; the chunk table
    decides whether each chunk's first row continues the previous chunk's
    last run and how many runs open before the chunk.
    """
    keys, order, by = list(keys), list(order), list(by)
    if not by:
        df, by = df.withColumn("_all", F.lit(0)), ["_all"]
    chunked, chunk_cols = assign_chunks(df, by, order, chunk_rows)
    part = by + chunk_cols
    w = Window.partitionBy(*part).orderBy(*order)

    def starts(frame: DataFrame) -> DataFrame:
        return (
            frame.withColumn("_key", F.struct(*[F.col(k) for k in keys]))
            .withColumn("_prev", F.lag("_key").over(w))
            .withColumn(
                "_inner",
                F.when(F.col("_prev").isNull(), 0).when(F.col("_prev").eqNullSafe(F.col("_key")), 0).otherwise(1),
            )
            .withColumn("_inner_sum", F.sum("_inner").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        )

    local = starts(deal_out(chunked, part))
    # The chunk table needs the starts of hot rows only; filtering before the
    # window keeps that second window as small as the hot keys.
    hot_local = starts(chunked.where(F.col("_hot")))
    stamp = [F.col(c) for c in order]
    chunks = hot_local.groupBy(*part).agg(
        F.min(F.struct(*stamp, F.col("_key").alias("_k"))).alias("_first"),
        F.max(F.struct(*stamp, F.col("_key").alias("_k"))).alias("_last"),
        F.sum("_inner").alias("_inner_total"),
    )
    along = Window.partitionBy(*by).orderBy(*chunk_cols)
    prev_last = F.lag("_last._k").over(along)
    first_starts = F.when(prev_last.isNull(), 1).when(prev_last.eqNullSafe(F.col("_first._k")), 0).otherwise(1)
    chunks = chunks.withColumn("_first_start", first_starts)
    opened_before = F.sum(F.col("_inner_total") + F.col("_first_start")).over(
        along.rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = chunks.select(*part, "_first_start", F.coalesce(opened_before, F.lit(0)).alias("_opened"))
    out = _join_carry(local, carry, part, len(chunk_cols))
    opened = F.coalesce(F.col("_opened"), F.lit(0)) + F.coalesce(F.col("_first_start"), F.lit(1))
    out = out.withColumn(name, (opened + F.col("_inner_sum")).cast("bigint"))
    return out.drop("_key", "_prev", "_inner", "_inner_sum", "_first_start", "_opened", *chunk_cols, "_all", "_hot")
