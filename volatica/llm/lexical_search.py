"""Ranked lexical search with a prefix tree of documents.

1. Each document becomes its length and the counts of those terms that any item asks for.
2. Tasks take documents in blocks. Within a block, a document is the path of its terms from the most to the least
   frequent one, so that documents share the beginnings of their paths. A node keeps the greatest count of each term and
   the smallest length factor below it, which bound every score below it.
3. For each item the tree is searched depth first, better bounds first. A node whose bound is below the item's worst
   place so far is left out with all that is below it.
4. The best of all tasks are ranked.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from volatica.llm.common import materialize

#: Separators as blanks, A-Z as a-z; terms are ASCII letters and digits and all that isn't ASCII.
TERM_BYTES = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in range(256)).lower()
#: Documents below a node that isn't divided any more, and counts held for one tree.
LEAF, TREE_CELLS = 64, 1 << 24


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def wanted_counts(text: Column, number: dict[bytes, int]) -> Column:
    """``struct<n, terms, counts>``: how many terms a text has, and those in ``number`` with how often they occur."""

    @arrow_udf("struct<n:long,terms:array<int>,counts:array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        n, ends, found, counts = [], [0], [], []
        for text in texts:
            every = terms(text.as_py())
            n.append(len(every))
            for term, times in Counter(every).items():
                if term in number:
                    found.append(number[term])
                    counts.append(times)
            ends.append(len(found))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), *lists], ["n", "terms", "counts"])

    return count(text.cast("binary"))


def score(weight: np.ndarray, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Scores of documents (columns of ``tf``) for terms (its rows) in whole numbers; rises with tf, falls with m."""
    return (weight[:, None] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))).sum(axis=0)


class DocumentTree:
    """Prefix tree of a block of documents; terms are numbered from the most frequent one."""

    def __init__(self, n_terms: int, doc_ids: np.ndarray, m: np.ndarray, paths: list[np.ndarray], counts: list[np.ndarray]):
        keys = [path.astype(">u4").tobytes() for path in paths]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.doc_ids, self.m = doc_ids[order], m[order]
        self.tf = np.zeros((n_terms, len(order)), np.int64 if max((int(c.max()) for c in counts if len(c)), default=0) >= 1 << 31 else np.int32)
        for at, i in enumerate(order):
            self.tf[paths[i], at] = counts[i]
        #: How many terms a path has in common with the one before.
        self.common = np.array([0] + [self._common(paths[a], paths[b]) for a, b in itertools.pairwise(order)])
        self.spans: list[tuple[int, int]] = []
        self.below: list[list[int]] = []
        self._divide(len(order))
        self.most = np.stack([self.tf[:, lo:hi].max(axis=1) for lo, hi in self.spans], axis=1)
        self.least_m = np.array([self.m[lo:hi].min() for lo, hi in self.spans])

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differs = a[:n] != b[:n]
        return int(differs.argmax()) if differs.any() else n

    def _divide(self, n: int) -> None:
        """Nodes from the root down. Small neighbours with the same beginning share a node."""
        self.spans.append((0, n))
        for at, (lo, hi) in enumerate(self.spans):  # grows meanwhile
            self.below.append([])
            if hi - lo <= LEAF:
                continue
            inner = self.common[lo + 1 : hi]
            edges = [lo, *(np.flatnonzero(inner == inner.min()) + lo + 1).tolist(), hi]
            start = lo
            for a, b in itertools.pairwise(edges):
                if a > start and b - start > LEAF:
                    self._add(at, start, a)
                    start = a
            self._add(at, start, hi)

    def _add(self, parent: int, lo: int, hi: int) -> None:
        self.below[parent].append(len(self.spans))
        self.spans.append((lo, hi))

    def search(self, wanted: np.ndarray, weight: np.ndarray, best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """``best``, a sorted list of ``(-score, doc_id)``, with better documents of this tree put in."""
        bound = score(weight, self.most[wanted].astype(np.int64), self.least_m)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            worst = -best[-1][0] if len(best) == top else 1
            if bound[node] < worst:
                continue
            if self.below[node]:
                waiting += sorted(self.below[node], key=bound.__getitem__)
                continue
            lo, hi = self.spans[node]
            scores = score(weight, self.tf[wanted, lo:hi].astype(np.int64), self.m[lo:hi])
            good = np.flatnonzero(scores >= worst)
            if len(good):
                best = sorted([*best, *zip((-scores[good]).tolist(), self.doc_ids[lo:hi][good].tolist())])[:top]
        return best


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10, block: int = 500) -> DataFrame:
    """The ``top`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``: ``item_id, rank, doc_id, score``.

    With N documents that have terms and L terms in them, a term that df documents hold weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms has the length factor m = 10 + 90 n N div L and the score
    sum of w * (10^9 tf div (1000 tf + 8 m)) over the item's terms, once each. Scores of 0 are left out, ties go to the smaller
    doc_id. Null texts have no terms, rows of one item_id are one item, documents without doc_id take no part, and
    repeated documents are ranked as often as they occur. Items are taken ``block`` at a time, each against all documents.
    """
    docs, found = docs.where("doc_id is not null").select("doc_id", "text"), None
    asked = items.groupBy("item_id").agg(F.array_distinct(F.collect_list(F.col("text").cast("binary"))).alias("texts")).toLocalIterator()
    while rows := list(itertools.islice(asked, block)):
        own = _best_of_block(docs, [(r["item_id"], sorted({t for text in r["texts"] for t in terms(bytes(text))})) for r in rows], items, top)
        found = own if found is None else found.unionByName(own)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return found


def _best_of_block(docs: DataFrame, asked: list[tuple[object, list[bytes]]], items: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    number = {t: k for k, t in enumerate(dict.fromkeys(t for _, own in asked for t in own))}
    vectors = materialize(docs.select("doc_id", wanted_counts(F.col("text"), number).alias("v")).select("doc_id", "v.*"), "search_vectors")
    size = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = size["docs"], max(size["terms"] or 0, 1)
    held = np.zeros(len(number), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each asked term
        held[r["term"]] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in held.tolist()], np.int64)
    place = np.empty(len(number), np.int64)  # from the most frequent term down
    place[np.argsort(-held, kind="stable")] = np.arange(len(number))
    weight_at = np.empty_like(weight)
    weight_at[place] = weight
    wanted = [np.sort(place[[number[t] for t in own]]) if own else np.zeros(0, np.int64) for _, own in asked]
    at_once = max(LEAF, TREE_CELLS // max(1, len(number)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                ids, m = part.column("doc_id").to_numpy(), 10 + 90 * part.column("n").to_numpy() * n_docs // n_terms
                paths, counts = [], []
                for own, times in zip(part.column("terms"), part.column("counts")):
                    path = place[own.values.to_numpy()]
                    order = np.argsort(path)
                    paths.append(path[order])
                    counts.append(times.values.to_numpy()[order])
                tree = DocumentTree(len(place), ids, m, paths, counts)
                best = [tree.search(own, weight_at[own], known, top) if len(own) else known for own, known in zip(wanted, best)]
        rows = [(k, doc_id, -negative) for k, known in enumerate(best) for negative, doc_id in known]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    hits = vectors.where(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(asked)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
