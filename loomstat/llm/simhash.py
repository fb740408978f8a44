"""Near duplicates among texts: 64-bit SimHash fingerprints that differ in at most two bits.

Fingerprints meet through a covering family of bit masks.  Each of the 64 bits is
given a vector of three bits that is not zero, and each of the seven vectors v that are not zero
makes a mask: the bits whose vector has an odd product with v.  The vectors of two
bits never span all three dimensions, so some v has an even product with both, and its mask
leaves both out.  Two fingerprints that differ in these bits only are therefore equal
under some mask.

Many near copies can share one masked value, so its members are not compared with each other.
Instead each is filed under itself and under all values one flip away of a bit that the mask leaves out.
Two fingerprints differ in at most two bits exactly if they share such a value, and no
value can have more than 65 members.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import map_texts
from loomstat.llm.components import connected_components
from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

BITS = 64
RADIUS = 2
SEED = 42
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Long texts are read in pieces of about so many bytes.
PIECE_BYTES = 1 << 20


def signed(value: int) -> int:
    """An unsigned 64-bit value as a Spark long."""
    return value - (1 << 64) if value >> 63 else value


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of which at least one leaves out any given `radius` bits; each keeps a little over half of all bits."""
    vectors = range(1, 1 << (radius + 1))
    of_bit = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i, u in enumerate(of_bit) if (u & v).bit_count() % 2) for v in vectors]


def word_lists(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time."""
    at = 0
    while at < len(data):
        space = SPACE.search(data, at + PIECE_BYTES)
        end = space.start() if space else len(data)
        yield data[at:end].split()
        at = end


def fingerprint(text: str, n: int = 3) -> int:
    """Bits that are set in over half of the hashes of all runs of `n` words, as a signed 64-bit value.

    A-Z count as lower case.  A text with fewer words has one run, all its words; without words the value is 0.
    """
    ones, total, words = np.zeros(BITS, np.int64), 0, []
    for more in word_lists(text.encode().lower()):
        words = words[len(words) - n + 1 :] + more if len(words) >= n else words + more
        hashes = [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in zip(*(words[i:] for i in range(n)))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return signed(xxhash.xxh64_intdigest(b" ".join(words), SEED)) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most two bits apart, directly or over others."""
    masks = [signed(m) for m in covering_masks()]
    kept = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "kept")
    filed = prints.select("fingerprint").distinct().select("fingerprint", kept)
    shared = filed.groupBy("mask", "kept").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most")).where("least <> most")
    left_out = F.element_at(F.array(*[F.lit(~m) for m in masks]), F.col("mask") + 1)
    met = filed.join(shared, ["mask", "kept"], "left_semi").groupBy("fingerprint").agg(F.bit_or(left_out).alias("free"))
    flips = F.explode(F.array(*[F.lit(signed(b)) for b in (0, *(1 << i for i in range(BITS)))])).alias("flip")
    near = met.select("fingerprint", "free", flips).where(F.col("flip").bitwiseAND(F.col("free")) == F.col("flip"))
    members = near.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")).agg(F.collect_list("fingerprint").alias("members"))
    return members.where(F.size("members") > 1).select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, fingerprint (long) and component_id.

    Documents are linked if their fingerprints differ in at most two bits;
    component_id is the smallest id that can be reached over links.  Null texts
    count as empty; texts without words have fingerprint 0 and are linked like any other.
    Rows that share an id are treated each by its own text.  Needs a checkpoint folder.
    """
    prints = map_texts(docs, lambda: lambda texts: [(fingerprint(t, n),) for t in texts], {"fingerprint": "long"}, id_col, text_col)
    prints = prints.toDF("id", "fingerprint").checkpoint()
    labels = connected_components(_links(prints))
    classes = (
        prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
        .join(labels, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    firsts = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
