"""Link documents whose sets of word n-grams are similar, and find the groups they form.

Comparing all pairs is out of reach, so documents meet through signatures.  A
similar pair of sets of about the same size differs in at most k n-grams.  If all
n-grams that can occur are dealt into more than k parts, such a pair agrees in
some part entirely.  A signature is the hash of what a set has in one part, so
every similar pair shares at least one.  With `spare` more parts, it shares
`spare` + 1.

Common passages give many unlike documents the same signature.  A signature
that more than CROWD sets have is not used.  That loses no pair unless both its
sets have more unused parts than `spare`.  Those sets meet through their rarest
n-grams instead: of sets in the same order, rare n-grams first, the leading
shares of a similar pair overlap.

Sets that met are compared by a sketch, a small fraction of the set, of which the number of unequal
bits never exceeds the number of unequal n-grams, and what remains exactly.  Within a
group of sets that met, the first few are compared with all; further pairs are only
compared if their sets are not connected yet.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.llm.bits import may_hold, value_filter
from loomstat.llm.components import connected_components
from loomstat.llm.scratch import Scratch, free_shuffles
from loomstat.llm.words import mix, window_hashes, word_bounds, word_hashes
from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

CROWD = 24
#: Words of 64 bits in the smallest sketches.
SKETCH_WORDS = 16
#: Signatures have 48 bits, the lowest kept free: the two empty bytes of each cost nothing when compressed.
MARK = np.uint64((1 << 48) - 2)
#: So many members of each group are compared with all others before the first look at what is connected.
PIVOTS = 4
#: For each byte, whether it separates words.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingles(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `n` words, with A-Z lower-cased; of the whole text if it has fewer words."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    starts, ends = word_bounds(SPACE[data])
    return np.unique(window_hashes(word_hashes(data, starts, ends), n))


def sketch(elements: np.ndarray) -> np.ndarray:
    """Bits that say for each part of the domain whether it holds an odd number of elements.

    There are at least as many parts as elements, or unlike sets would look alike, and always a power of two.
    """
    parts = 64 * SKETCH_WORDS
    while parts < len(elements):
        parts *= 2
    odd = np.bincount((elements >> np.uint64(7)) % np.uint64(parts), minlength=parts) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(elements: np.ndarray, similarity: float) -> tuple[np.ndarray, list[int]]:
    """Signatures of a set, and how many more unused parts it can bear in its two size classes.

    Sizes are divided into bands so wide that similar sets lie in the same or in
    neighbouring ones.  Every set has signatures for its own band and the next.
    The lowest bit of a signature is that of its band.
    """
    width = math.log(1 / similarity) * 1.0001
    own, found, slack = int(math.log(len(elements)) / width), [], [0, 0]
    for band in (own, own + 1):
        largest = math.ceil(math.exp((band + 1) * width))
        differ = int((1 - similarity) / (1 + similarity) * 2 * largest + 1e-9)
        spare = 2 + differ // 8
        parts = np.uint64(differ + 1 + spare)
        part = (elements >> np.uint64(20)) % parts
        order = np.argsort(part, kind="stable")
        part = part[order]
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        content = np.add.reduceat(mix(elements[order] + np.uint64(band)), first)
        found.append((mix(content + part[first]) & MARK) | np.uint64(band & 1))
        slack[band & 1] = spare - (int(parts) - len(first))
    return np.concatenate(found).view(np.int64), slack


def _is_alone(size: int, similarity: float) -> bool:
    """True if no other set can be similar: one element more or less would already be too many."""
    return not size or size / (size + 1) < similarity


def _key(elements: np.ndarray) -> bytes:
    return hashlib.blake2b(elements.tobytes(), digest_size=16).digest()


def _profiles(docs: DataFrame, n: int, similarity: float) -> DataFrame:
    """Per document: size and hash of its set and, if another set can be similar, sketch and how many unused parts it can bear."""
    def profile(text: str) -> tuple:
        s = shingles(text, n)
        if _is_alone(len(s), similarity):
            return len(s), _key(s) if len(s) else None, None, None, None
        return len(s), _key(s), sketch(s), *signatures(s, similarity)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.int32()]
        for batch in batches:
            if batch.num_rows:
                columns = zip(*[profile(t or "") for t in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, columns, types)], ["id", "size", "set_key", "sketch", "slack_even", "slack_odd"]
                )

    return docs.mapInArrow(run, "id long, size long, set_key binary, sketch array<long>, slack_even int, slack_odd int")


def _marks(docs: DataFrame, n: int, similarity: float) -> DataFrame:
    """(set_hash, mark) for every signature of every set; equal sets in one task give one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for text in batch.column(1).to_pylist():
                s = shingles(text or "", n)
                if not _is_alone(len(s), similarity) and (key := _key(s)) not in seen:
                    seen.add(key)
                    marks = signatures(s, similarity)[0]
                    owner = np.full(len(marks), int.from_bytes(key[:8], "big", signed=True))
                    yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(marks)], ["set_hash", "mark"])

    return docs.mapInArrow(run, "set_hash long, mark long")


def _sets(docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """(id, elements) of the given documents, and of some others.

    Joining on `ids` would move every text over the network, so tasks sort out texts by a filter of fixed size.
    """
    bits = value_filter(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                part = part.filter(pa.array(may_hold(bits, part.column(0).to_numpy(zero_copy_only=False))))
                found = [shingles(t or "", n).view(np.int64) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "elements"])

    return docs.mapInArrow(run, "id long, elements array<long>")


def _similar(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (size_a + size_b - common)


def _unequal_bits(a: str, b: str) -> Column:
    """In how many bits two sketches differ, the larger one folded to the size of the other.

    Of sets that can be similar neither has twice the elements of the other, so folding once is enough.
    """
    words = F.least(F.size(a), F.size(b))

    def folded(bits: str) -> Column:
        halves = F.zip_with(F.slice(bits, F.lit(1), words), F.slice(bits, words + 1, words), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > words, halves).otherwise(F.col(bits))

    return F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)


def _links(pairs: DataFrame, profiles: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    scratch = Scratch(docs.sparkSession)
    thin = profiles.select("id", "size", "sketch")
    a, b = (thin.select(*[F.col(c).alias(f"{c}_{side}") for c in thin.columns]) for side in "ab")
    most_common = (F.col("size_a") + F.col("size_b") - _unequal_bits("sketch_a", "sketch_b")) / 2
    likely = scratch.store(
        pairs.distinct()
        .join(a, F.col("a") == F.col("id_a")).join(b, F.col("b") == F.col("id_b"))
        .where(_similar(F.least("size_a", "size_b"), F.col("size_a"), F.col("size_b"), percent))
        .where(_similar(most_common, F.col("size_a"), F.col("size_b"), percent))
        .select("a", "b")
    )
    sets = scratch.store(_sets(docs, likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), n))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i in range(batch.num_rows):
                x, y = (batch.column(c)[i].values.to_numpy() for c in (2, 3))
                common = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    left, right = sets.toDF("a", "elements_a"), sets.toDF("b", "elements_b")
    links = likely.join(left, "a").join(right, "b").select("a", "b", "elements_a", "elements_b").mapInArrow(compare, "a long, b long").checkpoint()
    scratch.clear()
    free_shuffles(docs.sparkSession)
    return links


def _rare_shingle_groups(docs: DataFrame, crowded: DataFrame, n: int, percent: int, scratch: Scratch) -> DataFrame:
    """(mark, id, size, after): each crowded set under its rarest n-grams, one more than a similar set can lack.

    `after` is the number of its n-grams from this one on, in the order of rarity.
    """
    rows = scratch.store(_sets(docs, crowded, n).select("id", F.size("elements").alias("size"), F.explode("elements").alias("mark")))
    uses = rows.groupBy("mark").agg(F.count("*").alias("uses"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("uses", "mark"))
    leading = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    return rows.join(uses, "mark").withColumn("rank", rank).where((F.col("rank") <= leading) & (F.col("uses") > 1)).select("mark", "id", "size", (F.col("size") - F.col("rank") + 1).alias("after"))


def _may_be_similar(percent: int) -> Column:
    """For two members of a group: whether what can still be common is enough.

    At the first n-gram that two sets share, in the order of rarity, all common ones lie from there on.
    """
    common = F.least("after", "other_after")
    return _similar(common, F.col("size"), F.col("other_size"), percent)


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_shingles, component_id and copies.

    Two documents are linked if their sets of `n`-word runs have a Jaccard
    similarity of `percent` / 100 or more; component_id is the smallest id that
    can be reached over links, and copies the number of documents with the same
    set.  A text with fewer than `n` words has one run, all its words.  Null and
    empty texts have no runs and are linked with nothing.  Rows that share an id
    count as linked.  Needs a checkpoint folder.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    brief, scratch = Scratch(docs.sparkSession), Scratch(docs.sparkSession)
    every = _profiles(docs, n, percent / 100).checkpoint()
    classes = every.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first_id"), F.max("size").alias("size"), F.count("*").alias("copies")).checkpoint()
    firsts = classes.select("set_key", F.col("first_id").alias("id"), "size")
    profiles = scratch.store(every.where("sketch is not null").join(firsts.drop("size"), ["id", "set_key"], "left_semi"))

    same = Window.partitionBy("mark")
    shared = (
        _marks(docs, n, percent / 100)
        .withColumns({"least": F.min("set_hash").over(same), "most": F.max("set_hash").over(same)}).where("least <> most").select("mark", "set_hash").distinct()
    )
    set_hash = F.conv(F.hex(F.substring("set_key", 1, 8)), 16, -10).cast("long")
    groups = brief.store(
        shared.join(firsts.withColumn("set_hash", set_hash), "set_hash")
        .withColumns({"met": F.count("*").over(same), "members": F.bit_xor(F.xxhash64("id")).over(same)})
        .select("mark", "id", "size", "met", "members")
    )
    unused = groups.where(F.col("met") > CROWD).groupBy("id").agg(F.count_if(F.expr("mark & 1 = 0")).alias("even"), F.count_if(F.expr("mark & 1 = 1")).alias("odd"))
    crowded = profiles.join(unused, "id", "left").where("coalesce(even, 0) > slack_even or coalesce(odd, 0) > slack_odd").select("id")
    # Near copies share most of their signatures: of those with the same members, one is enough.
    small = groups.where(F.col("met") <= CROWD).select(F.col("members").alias("mark"), "id", "size", F.col("size").alias("after")).distinct()
    members = scratch.store(small.union(_rare_shingle_groups(docs, crowded, n, percent, brief)))
    brief.clear()

    other = [F.col(c).alias(f"other_{c}" if c != "id" else "other") for c in ("id", "size", "after")]
    order = F.row_number().over(Window.partitionBy("mark").orderBy("id"))
    first = members.withColumn("order", order).where(F.col("order") <= PIVOTS).select("mark", *other)
    pairs = members.join(first, "mark").where((F.col("id") > F.col("other")) & _may_be_similar(percent))
    links = _links(pairs.select(F.col("other").alias("a"), F.col("id").alias("b")), profiles, docs, n, percent)
    labels = connected_components(links)

    # Pairs in different components: one of the two is outside the group's largest component.
    placed = members.join(labels, F.col("id") == F.col("node"), "left").select(*members.columns, F.coalesce("component", "id").alias("component"))
    main = placed.groupBy("mark", "component").agg(F.count("*").alias("n")).groupBy("mark").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    mixed = scratch.store(placed.join(main.where("parts > 1"), "mark"))
    outside = mixed.where("component <> main").select("mark", *other, F.col("component").alias("other_component"))
    pairs = mixed.join(outside, "mark").where(F.expr("component <> other_component and (component = main or id < other)") & _may_be_similar(percent))
    more = _links(pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")), profiles, docs, n, percent)
    labels = connected_components(links.union(more))
    scratch.clear()

    return (
        every.join(classes.drop("size"), "set_key", "left").join(labels, F.col("first_id") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "first_id", "id").alias("component_id"), F.coalesce("copies", F.lit(1)).alias("copies"))
    )
