"""Find benchmark questions in documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, units after numbers, and names become
placeholders, and other words are lower-cased.  Documents and benchmark items are joined on hashes of
runs of words as they stand, which find copies, and on hashes of runs of template words.  A template match
is a question with new parameters only if the parameters correspond: wherever the item repeats a value, the
document must repeat one too.  Different values may become equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.llm.batches import map_texts
from loomstat.llm.bits import may_hold, value_filter
from loomstat.llm.words import window_hashes, word_hashes
from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

#: Units of measure and currency that may follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons cup cups s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years dollar dollars cent cents euro euros percent degree degrees mph kmh watt watts volt volts"
).split()
NUMBER, UNIT, NAME = np.arange(1, 4, dtype=np.uint64)
#: Fewest different words besides placeholders in a run with other values; with fewer, lists of numbers would match each other.
LITERAL = 6


class Templates(NamedTuple):
    words: np.ndarray  #: hash of each word, or its placeholder
    values: np.ndarray  #: hash of each word as it stands in lower case
    fixed: np.ndarray  #: whether the word counts as one that new parameters leave alone


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer("".join(UNITS).encode(), np.uint8)
    ends = np.cumsum([len(u) for u in UNITS])
    return np.sort(word_hashes(data, np.append(0, ends[:-1]), ends))


def templates(text: str, units: np.ndarray) -> Templates:
    """Words are runs of letters or runs of digits; a point or comma between digits belongs to the number.

    A capitalised word may be a name, unless its second letter is a capital too.  One that opens a
    sentence may as well be any other word, so it gets the placeholder of a name but still counts as fixed.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    lower = np.frombuffer(text.encode().lower(), np.uint8)
    digit = (data >= 48) & (data <= 57)
    if digit.any():
        inner = np.flatnonzero(((data == 44) | (data == 46))[1:-1] & digit[:-2] & digit[2:]) + 1
        digit[inner] = True
    kind = digit * np.int8(2) + ((lower >= 97) & (lower <= 122) | (data >= 128)).view(np.int8)
    edge = np.flatnonzero(np.diff(np.concatenate(([0], kind, [0]))))
    starts, ends = edge[:-1], edge[1:]
    filled = kind[starts] > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[filled], ends[filled]
    values = word_hashes(lower, starts, ends)
    if not len(values):
        return Templates(values, values, np.zeros(0, bool))
    words, number = values.copy(), kind[starts] == 2
    follows = np.append(False, number[:-1])
    words[follows & np.isin(values, units)] = UNIT
    stops = np.flatnonzero((data == 33) | (data == 46) | (data == 63) | (data == 58) | (data == 10))
    opens = np.append(True, np.searchsorted(stops, starts[1:]) > np.searchsorted(stops, ends[:-1]))
    second = np.minimum(starts + 1, ends - 1)
    accented = (data[starts] == 0xC3) & (data[second] >= 0x80) & (data[second] <= 0x9E)
    capital = (data >= 65) & (data <= 90)
    words[capital[starts] & ~(capital[second] & (second > starts)) | accented] = NAME
    words[number] = NUMBER
    return Templates(words, values, (words > NAME) | (words == NAME) & opens)


def _changeable(found: Templates, size: int, bits: np.ndarray | None = None) -> Iterator[tuple]:
    """(place, window, slots) of each run of `size` words that may occur with other values; `slots` are its own.

    With `bits`, only runs that may occur in the benchmark; those of the benchmark itself must have LITERAL fixed words.
    """
    words, values, fixed = found
    hashes = window_hashes(words, size)
    keep = hashes != window_hashes(values, size)
    if bits is not None:
        keep &= may_hold(bits, hashes)
    for at in np.flatnonzero(keep).tolist():
        run = slice(at, at + size)
        slot = words[run] <= NAME
        if bits is not None or len(np.unique(values[run][fixed[run]])) >= LITERAL:
            yield at, hashes[at].astype(np.int64), values[run][slot].astype(np.int64)


def _item_windows(size: int) -> Callable[[str], Iterator[tuple]]:
    """All runs of `size` words of an item, or all its words if it has fewer; runs of words as they stand have no slots.

    Each item is also read as it looks inside a sentence, where its first word is in lower case.
    """
    units = _unit_hashes()

    def find(text: str) -> Iterator[tuple]:
        found = templates(text, units)
        n = min(size, len(found.words))
        if n:
            yield from ((at, window, []) for at, window in enumerate(window_hashes(found.values, n).astype(np.int64)))
            yield from _changeable(found, n)
            yield from ((0, *rest) for at, *rest in _changeable(templates(text[:1].lower() + text[1:], units), n) if at == 0)

    return find


def _short_lengths(benchmark: DataFrame, size: int) -> list[int]:
    """The different numbers of words, below `size`, that items have."""
    def start():
        units = _unit_hashes()
        return lambda texts: [(len(templates(t, units).words),) for t in texts]

    lengths = map_texts(benchmark, start, {"length": "int"}, "item_id").where(F.col("length").between(1, size - 1))
    return sorted(r["length"] for r in lengths.select("length").distinct().collect())


def _document_windows(sizes: list[int], bits: np.ndarray) -> Callable[[str], Iterator[tuple]]:
    """The runs of a document, of each of the `sizes`, that may occur in the benchmark; a run of words as they stand is given once, without its place."""
    units = _unit_hashes()

    def find(text: str) -> Iterator[tuple]:
        found = templates(text, units)
        for n in (n for n in sizes if n <= len(found.words)):
            hashes = window_hashes(found.values, n)
            yield from ((None, window, []) for window in np.unique(hashes[may_hold(bits, hashes)]).astype(np.int64))
            yield from _changeable(found, n, bits)

    return find


def _windows(texts: DataFrame, find: Callable[[str], Iterable[tuple]]) -> DataFrame:
    """(id, version, place, window, slots) of each run that `find` returns for the texts; `version` tells texts with one id apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, rows = [], [], []
            for key, text, version in zip(*(c.to_pylist() for c in batch.columns)):
                found = list(find(text or ""))
                rows += found
                ids += [key] * len(found)
                versions += [version] * len(found)
            places, hashes, slots = zip(*rows) if rows else ((), (), ())
            numbers = [pa.array(c, pa.int64()) for c in (ids, versions, places, hashes)]
            yield pa.RecordBatch.from_arrays([*numbers, pa.array(slots, pa.list_(pa.int64()))], ["id", "version", "place", "window", "slots"])

    versioned = texts.select("*", F.xxhash64(texts.columns[1]))
    return versioned.mapInArrow(run, "id long, version long, place long, window long, slots array<long>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, item_id, n_windows): documents that hold a benchmark item or a part of it.

    `n_windows` counts the places of the item where a run of `size` words begins
    that the document shares.  Items with fewer words are matched as a whole,
    anywhere in a document; an item of one word is in every document with that word.
    A run with other numbers, names or units only counts if it has at least LITERAL
    different words besides them; copies need none.
    Null and empty texts match nothing; an item or document that is repeated is
    reported once.  Needs a checkpoint folder.
    """
    items = _windows(benchmark.select("item_id", "text"), _item_windows(size)).distinct().checkpoint()
    bits = value_filter(items.select("window"))
    found = _windows(docs.select(id_col, text_col), _document_windows([*_short_lengths(benchmark, size), size], bits))
    items = items.select("window", *(F.col(c).alias(f"item_{c}") for c in ("id", "version", "place", "slots")))
    pairs = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))
    # Copies have no shift and no slots, so they always pass; runs with other values are judged with those that follow without a gap.
    aligned = ["id", "version", "item_id", "item_version", "shift"]
    rank = F.dense_rank().over(Window.partitionBy(*aligned).orderBy("item_place"))
    return (
        found.join(items, "window").where(F.size("slots") == F.size("item_slots"))
        .withColumn("shift", F.col("place") - F.col("item_place"))
        .select(*aligned, "item_place", (F.col("item_place") - rank).alias("stretch"), F.explode_outer(pairs).alias("pair"))
        .groupBy(*aligned, "stretch")
        .agg(F.collect_set("item_place").alias("places"), F.count_distinct("pair").alias("pairs"), F.count_distinct("pair.item").alias("item_values"))
        .where("pairs = item_values")
        .groupBy(F.col("id").alias(id_col), "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("n_windows"))
    )
