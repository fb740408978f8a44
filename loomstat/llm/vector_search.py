"""Nearest neighbours by inner product with a vantage-point tree per shard.

Vectors are dealt to shards of bounded size, and each shard gets a tree: a node
picks one vector, the vantage point, and splits the rest into a near and a far
half by distance from it.  A search enters the half that the query is in, and
the other one only if the triangle inequality allows better results there.
`relax` tightens that test; at 1 the search is exact.

Trees need a metric, so inner products are turned into Euclidean distances:
every vector gets one more component that brings it to the length of the longest
one, and queries get 0 there.  The nearest vector then has the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

SHARD_ROWS = 8_192
QUERY_ROWS = 1_024
LEAF_ROWS = 256


class Tree:
    """A vantage-point tree over the rows of `points`; ids are sorted, so ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 5):
        self.ids, self.vectors = ids, vectors
        extra = np.sqrt(np.maximum(longest**2 - np.einsum("nd,nd->n", vectors, vectors), 0))
        self.points = np.hstack([vectors, extra[:, None]])
        self.rng = np.random.default_rng(seed)
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return np.sort(rows)
        vantage = self.points[self.rng.choice(rows)]
        distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
        radius = np.median(distance)
        near = distance <= radius
        if near.all():  # more than half of the rows lie equally far away
            near = distance < radius
        if near.all() or not near.any():
            return np.sort(rows)
        return vantage, radius, self._split(rows[near]), self._split(rows[~near])

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and products of the k nearest vectors of each query, -1 where there are fewer."""
        rows = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), -np.inf)
        points = np.hstack([queries, np.zeros((len(queries), 1))])
        lengths = np.einsum("qd,qd->q", queries, queries)
        reach = np.einsum("nd,nd->n", self.points, self.points).max(initial=0.0)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                # einsum adds up each pair alike, so equal vectors get equal products.
                found = np.einsum("qd,nd->qn", queries[active], self.vectors[node])
                found[own_ids[active][:, None] == self.ids[node][None, :]] = -np.inf
                all_scores = np.hstack([scores[active], found])
                all_rows = np.hstack([rows[active], np.broadcast_to(node, found.shape)])
                all_rows[np.isneginf(all_scores)] = -1
                least = np.partition(all_scores, -k, axis=1)[:, -k, None]
                query, column = np.nonzero(all_scores >= least)
                order = np.lexsort((all_rows[query, column], -all_scores[query, column], query))
                first = np.searchsorted(query, np.arange(len(active)))  # of each query's k or more entries
                best = order[first[:, None] + np.arange(k)]
                scores[active], rows[active] = all_scores[query[best], column[best]], all_rows[query[best], column[best]]
                return
            vantage, radius, near, far = node
            distance = np.linalg.norm(points[active] - vantage, axis=1)
            inside = distance <= radius
            visit(near, active[inside])
            visit(far, active[~inside])
            # The k-th product found so far, as a distance: anything better lies closer than that.
            limit = np.sqrt(np.maximum(lengths[active] + reach - 2 * scores[active, -1], 0))
            open_ = np.abs(distance - radius) <= relax * limit + 1e-9
            visit(far, active[inside & open_])
            visit(near, active[~inside & open_])

        visit(self.root, np.arange(len(queries)))
        return rows, scores


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """The `k` rows of `vectors` with the largest inner product for each row of `queries`.

    Both have vec_id and embedding.  Returns query_id, rank (from 1), vec_id and
    score, computed in double precision on the given vectors; ties go to the
    smaller vec_id.  A query does not find its own vec_id.  Vectors that are null,
    all zero, or hold null or non-finite components take no part, nor do those of
    another length than the query.  Repeated rows count once.

    Of equal vectors only the k + 1 with the smallest ids can be among a query's
    nearest, so only those are searched.  A block of queries meets a shard of
    vectors in one task, which holds those two and nothing else.
    """
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    # Adding 0 turns a component of -0.0 into 0.0, so that equal vectors look alike.
    candidates = vectors.where(usable).selectExpr("vec_id", "transform(embedding, x -> x + 0F) as embedding")
    asked = queries.where(usable).selectExpr("vec_id as query_id", "transform(embedding, x -> x + 0F) as query").distinct()
    same = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = candidates.distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")

    sizes = vectors.where(usable).selectExpr("count(*) n", "max(sqrt(aggregate(embedding, 0D, (t, x) -> t + double(x) * double(x)))) longest").first()
    shards = -(-sizes["n"] // shard_rows) or 1
    blocks = -(-asked.count() // query_rows) or 1
    longest = sizes["longest"] or 0.0

    dealt = candidates.withColumn("shard", F.pmod(F.hash("vec_id"), F.lit(shards))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = asked.withColumn("block", F.pmod(F.hash("query_id"), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for size, few in wanted.groupby(wanted["query"].map(len)):
            many = found[found["embedding"].map(len) == size].sort_values("vec_id")
            if len(many):
                tree = Tree(many["vec_id"].to_numpy(), np.stack(many["embedding"].to_numpy()).astype(float), longest)
                rows, scores = tree.search(np.stack(few["query"].to_numpy()).astype(float), few["query_id"].to_numpy(), k, relax)
                kept = rows >= 0
                parts.append(pd.DataFrame({"query_id": np.repeat(few["query_id"].to_numpy(), kept.sum(1)), "vec_id": tree.ids[rows[kept]], "score": scores[kept]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        dealt.groupBy("shard", "block").cogroup(met.groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
