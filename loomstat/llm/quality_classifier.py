"""Score documents by quality with embeddings of words and character n-grams.

Every word and every run of three and of five bytes is hashed to a row of an
embedding table; pairs of equal neighbouring words share one row.  A document is the mean of its rows, and a softmax layer on
that mean gives the probability of each class.  Table and layer are learned
together by stochastic gradient descent.

For scoring, the layer is folded into the table: the logit of a mean of rows is
the mean of the rows' own logits, so a document costs one number per feature.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import map_texts
from loomstat.llm.words import word_bounds, word_hashes
from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

BUCKET_BITS = 17
NGRAMS = (3, 5)
#: The table row of every pair of equal neighbouring words, whatever the word.
REPEATED = 0
PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Texts are hashed in pieces of about this many bytes, to bound memory; n-grams and words across a cut are kept by the overlap.
PIECE_BYTES = 1 << 20


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes + np.uint64(kind)) * PRIME
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(text: str) -> Iterator[np.ndarray]:
    """Table rows of all words and n-grams of a text, a piece at a time."""
    data = np.frombuffer(text.encode(), np.uint8)
    for at in range(0, len(data), PIECE_BYTES):
        for n in NGRAMS:
            part = data[at : at + PIECE_BYTES + n - 1].astype(np.uint64)
            if len(part) >= n:
                hashes = part[: len(part) - n + 1].copy()
                for i in range(1, n):
                    hashes = (hashes << np.uint64(8)) | part[i : len(part) - n + 1 + i]
                yield _bucket(hashes, n)
    words = word_hashes(data, *word_bounds(data <= 32))
    yield _bucket(words, 1)
    yield np.full(np.count_nonzero(words[1:] == words[:-1]), REPEATED, np.int32)


def feature_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different table rows of a text, and how often each occurs."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for rows in features(text):
        counts += np.bincount(rows, minlength=len(counts))
    rows = np.flatnonzero(counts)
    return rows.astype(np.int32), counts[rows]


def _packed(rows: np.ndarray, counts: np.ndarray) -> bytes:
    """Feature counts in about as many bytes as a short text has; gaps between rows take less room than rows."""
    return zlib.compress(np.concatenate((np.diff(rows, prepend=0), counts)).astype("<u4").tobytes(), 1)


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    gaps, counts = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
    return np.cumsum(gaps).astype(np.int32), counts


@dataclass
class QualityModel:
    """The logit of class 1 that each table row adds to the mean, and the constant part."""

    logits: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability of class 1; for the empty text, that of the constant part alone."""
        total, n = 0.0, 0
        for rows in features(text):
            total += float(self.logits[rows].sum(dtype=np.float64))
            n += len(rows)
        return float(1 / (1 + np.exp(-(total / max(n, 1) + self.bias))))


def train(docs: list[tuple[np.ndarray, np.ndarray]], labels: list[int], dim: int = 8, steps: int = 600, batch: int = 32, rate: float = 4.0, seed: int = 7) -> QualityModel:
    """Fit embeddings and softmax layer by `steps` steps of stochastic gradient descent of linearly falling size.

    `docs` holds the feature counts of each document.  Without any document there is nothing to hold against a document, so the model gives every text the score 1.
    """
    if not docs:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), np.inf)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    layer, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    weights = [(counts / max(counts.sum(), 1)).astype(np.float32) for _, counts in docs]
    target = np.eye(2, dtype=np.float32)[np.asarray(labels, int)]
    done = 0
    while done < steps:
        order = rng.permutation(len(docs))
        for at in range(0, len(docs), batch):
            chosen = order[at : at + batch]
            step = rate * max(1 - done / steps, 0)
            done += 1
            means = np.stack([weights[i] @ table[docs[i][0]] for i in chosen])
            logits = means @ layer + bias
            shares = np.exp(logits - logits.max(1, keepdims=True))
            error = (shares / shares.sum(1, keepdims=True) - target[chosen]) / len(chosen)
            back = error @ layer.T
            layer -= step * means.T @ error
            bias -= step * error.sum(0)
            for i, slope in zip(chosen, back):
                # A row's share of the mean is tiny, so rows take larger steps than the layer.
                table[docs[i][0]] -= step * 50 * weights[i][:, None] * slope
    return QualityModel(table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def held_out(doc_id) -> F.Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> QualityModel:
    """Train on at most `max_rows` labelled documents outside the held-out quarter, picked by a hash of the id.

    Tasks count the features, so that only counts of bounded size reach the
    driver, not texts.  If ids repeat, the first `max_rows` of their rows count.
    """
    labelled = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)

    def start():
        return lambda texts: [(_packed(*feature_counts(t)),) for t in texts]

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.struct("doc_id", F.xxhash64("text").alias("version"), "quality").alias("row"), "text")
    found = map_texts(texts, start, {"features": "binary"}, "row").orderBy("row").limit(max_rows).collect()
    return train([_unpacked(r["features"]) for r in found], [r["row"]["quality"] for r in found])


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, score from 0 to 1, and whether it reaches `threshold`.

    Null texts are scored as empty ones.  Repeated rows stay.
    """
    def start():
        return lambda texts: [(s := model.score(t), int(s >= threshold)) for t in texts]

    return map_texts(docs, start, {"score": "double", "predicted": "int"}, id_col, text_col)
