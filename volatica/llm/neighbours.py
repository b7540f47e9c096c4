"""Approximate nearest neighbours by permutation index.

A vector is represented by the order of a fixed set of pivots from nearest to farthest: near vectors see the
pivots in a like order. Vectors are spread over blocks. Each block posts its vectors in one inverted list per
pivot, under the pivots nearest to them. A query collects the lists of its own nearest pivots, ranks what it
finds by footrule distance (the sum of differences in pivot rank), and reranks the best by true distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector the rank of every pivot by distance, 0 for the nearest; ties go to the earlier pivot."""
    ranks = np.empty((len(vectors), len(pivots)), np.int16)
    squares = (pivots * pivots).sum(1)
    for i in range(0, len(vectors), 4096):
        part = vectors[i : i + 4096]
        order = np.argsort(squares - 2 * (part @ pivots.T), axis=1, kind="stable")
        np.put_along_axis(ranks[i : i + 4096], order, np.arange(len(pivots), dtype=np.int16)[None].repeat(len(part), 0), 1)
    return ranks


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int, post: int, probe: int, rerank: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest found in one block for each query.

    Equal vectors count as one until the end, so that many copies never push other vectors out of the
    ``rerank`` best.
    """
    order = np.argsort(ids, kind="stable")
    order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
    ids, vectors = ids[order], vectors[order]
    _, first, group = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
    members = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[members], np.arange(len(first) + 1))
    distinct = vectors[first]
    ranks = pivot_ranks(distinct, pivots)
    lists = [np.flatnonzero(ranks[:, p] < post) for p in range(len(pivots))]
    found = []
    for query_id, query, own in zip(query_ids, queries, pivot_ranks(queries, pivots), strict=True):
        seen = np.zeros(len(distinct), bool)
        for p in np.flatnonzero(own < probe):
            seen[lists[p]] = True
        candidates = np.flatnonzero(seen)
        if len(candidates) < min(rerank, len(distinct)):  # sparse lists: take the whole block
            candidates = np.arange(len(distinct))
        if len(candidates) > rerank:
            footrule = np.abs(ranks[candidates] - own).sum(1, dtype=np.int32)
            candidates = candidates[np.argpartition(footrule, rerank)[:rerank]]
        distance = np.sqrt(((distinct[candidates] - query) ** 2).sum(1))
        hits: list[tuple[float, int]] = []
        limit = None
        for i in np.argsort(distance, kind="stable"):
            if limit is not None and distance[i] > limit:
                break
            group_ids = ids[members[starts[candidates[i]] : starts[candidates[i] + 1]]][: k + 1]
            hits += [(float(distance[i]), int(x)) for x in group_ids if x != query_id]
            if limit is None and len(hits) >= k:
                limit = distance[i]
        found += [(int(query_id), x, d) for d, x in sorted(hits)[:k]]
    return found


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 10, n_pivots: int = 256, post: int = 16, probe: int = 32, rerank: int = 600, block_rows: int = 20_000
) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` nearest rows of each query, by Euclidean distance.

    Both inputs have ``vec_id`` and ``embedding``. Ties go to the smaller ``vec_id``; a row is no neighbour of
    the query with its own id. Vectors that are null, all zero, of another length than most, or that hold a
    null or non-finite component take no part. A repeated ``vec_id`` counts once. Pivots are the
    ``n_pivots`` rows of smallest id hash; every row is indexed.
    """
    numbers = F.col("embedding").cast("array<double>")
    fit = ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(numbers, lambda x: x != 0)
    take = lambda df: df.select("vec_id", numbers.alias("v")).where(fit & F.col("vec_id").isNotNull())
    rows, queries = take(rows), take(queries)
    width = rows.agg(F.mode(F.size("v")).alias("n"), F.count("*").alias("rows")).first()
    if not width["rows"]:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, queries = rows.where(F.size("v") == width["n"]), queries.where(F.size("v") == width["n"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()
    pivots = np.unique(np.array([r["v"] for r in sample]), axis=0)
    n_blocks = -(-width["rows"] // block_rows)
    n_query_blocks = -(-queries.count() // block_rows) or 1
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.withColumn("block", place(n_blocks)).withColumn("query_block", spread(n_query_blocks))
    asked = queries.withColumn("query_block", place(n_query_blocks)).withColumn("block", spread(n_blocks))

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(wanted):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        wanted = wanted.drop_duplicates("vec_id")
        found = search_block(own["vec_id"].to_numpy(), np.stack(own["v"]), wanted["vec_id"].to_numpy(), np.stack(wanted["v"]), pivots, k, post, probe, rerank)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = data.groupBy("query_block", "block").cogroup(asked.groupBy("query_block", "block")).applyInPandas(search, FOUND)
    # Each block gives k rows per query at most; the best k of them all follow.
    best = F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score")
    )
