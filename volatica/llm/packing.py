"""Packing by lexical retrieval: documents that share rare tokens end up in the same training sequence.

Documents are tokenized once and dealt over shards of bounded size, those with the same most telling token together.
Each shard builds a BM25 inverted index over its documents' tokens, with document frequencies of the whole corpus.
A sequence starts
with a seed document; the seed's best unused neighbours follow until the window is full. The document that
overflows is cut, and its rest seeds the next sequence, so only a shard's last sequence needs padding.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from volatica.llm.common import materialize

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Encoder:
    """Byte-level BPE with remembered words.

    A blank before a word always starts a new unit of ``SPLIT``, so a text can be cut there and each part
    encoded once. Texts where a blank meets other white space go through the tokenizer whole.
    """

    REMEMBERED = 400_000

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        self.words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), np.uint16).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as 16-bit numbers."""
        first, *parts = text.split(" ")
        if not all(parts) or any(p[0].isspace() for p in parts):
            return self._encode(text)
        words, out = self.words, [self._encode(first)]
        for part in parts:
            ids = words.get(part)
            if ids is None:
                if len(words) >= self.REMEMBERED:
                    words.clear()
                ids = words[part] = self._encode(" " + part)
            out.append(ids)
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def token_ids(text: Column, ranks: bytes) -> Column:
    """Each text's ids, followed by the end id, as little-endian 16-bit numbers; a null text is an empty one."""

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, end = _encoder(ranks), np.array([END], np.uint16).tobytes()
        return pa.array([encoder.encode(x or "") + end for x in texts.to_pylist()], pa.binary())

    return encode(text)


def distinct_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of a non-empty document in rising order, and how often each occurs."""
    ids = np.sort(ids, kind="stable")  # a radix sort for 16-bit numbers
    edges = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1], [True]]))
    return ids[edges[:-1]], edges[1:] - edges[:-1]


def document_frequencies(tokens: DataFrame) -> np.ndarray:
    """In how many documents each id occurs, over all documents: one number per entry of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total[distinct_ids(np.frombuffer(ids.as_buffer(), np.uint16))[0]] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], names=["id", "n"])

    out = np.zeros(1 << 16, np.int64)
    for r in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        out[r["id"]] = r["n"]
    return out


def telling_token(ids: np.ndarray, idf: np.ndarray) -> int:
    """The token that weighs most in a document; ``idf`` is 0 for tokens that no other document has."""
    own, tf = distinct_ids(ids)
    return int(own[np.argmax(idf[own] * tf / (tf + 1.2))])


def shard_edges(sizes: dict[int, int], shard_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """``(start, width)`` of each token's documents when all are laid out in a row that is cut into shards.

    Width 0 keeps a token's documents in one shard; those of a token that fills more than one are spread over its width.
    """
    start, width, at = np.zeros(1 << 16), np.zeros(1 << 16), 0
    for token, size in sorted(sizes.items()):
        wide = size > shard_tokens
        start[token], width[token] = (at, size) if wide else (at + size / 2, 0)
        at += size
    return start / shard_tokens, width / shard_tokens


class Index:
    """BM25 inverted index of one shard, with a query for the unused documents nearest to one of its own."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, query_terms: int, k1: float = 1.2, b: float = 0.75):
        self.query_terms, self.n = query_terms, len(docs)
        mean = sum(map(len, docs)) / max(1, len(docs))
        terms, weights = [], []
        self.top: list[np.ndarray] = []
        for ids in docs:
            own, tf = distinct_ids(ids)
            weight = idf[own] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(ids) / mean))
            terms.append(own)
            weights.append(weight.astype(np.float32))
            self.top.append(own[np.argsort(-idf[own], kind="stable")])
        term, doc = np.concatenate(terms), np.repeat(np.arange(self.n, dtype=np.int32), [len(x) for x in terms])
        order = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[order], np.concatenate(weights)[order]
        self.starts = np.searchsorted(term[order], np.arange((1 << 16) + 1))

    def nearest(self, seed: int, used: np.ndarray, most: int) -> np.ndarray:
        """Unused documents that share the rarest of the seed's tokens that others have, best first, then earlier ones."""
        top = self.top[seed]
        top = top[self.starts[top.astype(np.int64) + 1] - self.starts[top] > 1][: self.query_terms]
        if not len(top):
            return np.zeros(0, np.int64)
        spans = [slice(self.starts[t], self.starts[int(t) + 1]) for t in top]
        scores = np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), self.n)
        scores[used] = 0
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")[:most]]


def fill_windows(docs: list[np.ndarray], idf: np.ndarray, window: int, query_terms: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of each piece; the pieces cover every token once."""
    index, used = Index(docs, idf, query_terms), np.zeros(len(docs), bool)
    sequence = offset = following = 0
    current: int | None = None
    near: list[int] = []
    while True:
        near = [x for x in near if not used[x]]
        if not near and current is not None:
            near = index.nearest(current, used, 16).tolist()
        if near:
            doc = near.pop(0)
        else:
            while following < len(docs) and used[following]:
                following += 1
            if following == len(docs):
                return
            doc = following
        used[doc] = True
        start, size = 0, len(docs[doc])
        if current is None or offset == 0:
            current, near = doc, []
        while start < size:
            length = min(window - offset, size - start)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset = sequence + 1, 0
                current, near = (doc, []) if start < size else (None, [])


def pack(docs: DataFrame, ranks_path: str, window: int = 1024, shard_tokens: int = 2_000_000, query_terms: int = 24) -> DataFrame:
    """Pack all ``docs(doc_id, text)`` into sequences of at most ``window`` tokens; a row for each piece.

    ``ranks_path`` names a byte-level vocabulary in rank form. A document's tokens end with id 0; null and
    empty texts have that id only. ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's. ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers. Repeated
    rows are packed as often as they occur. ``sequence_id`` is unique over all shards.
    """
    with open(os.fspath(ranks_path), "rb") as file:
        ranks = file.read()
    tokens = materialize(docs.select("doc_id", token_ids(F.col("text"), ranks).alias("ids"), F.monotonically_increasing_id().alias("row")), "packing_tokens")
    size = tokens.agg(F.count("*").alias("docs")).first()
    frequency = document_frequencies(tokens)
    idf = np.log1p((size["docs"] - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    shared_idf = np.where(frequency > 1, idf, 0).astype(np.float32)

    @arrow_udf("int")
    def topic(ids: pa.Array) -> pa.Array:
        return pa.array([telling_token(np.frombuffer(x.as_buffer(), np.uint16), shared_idf) for x in ids], pa.int32())

    # A row for each entry of the vocabulary at most.
    sizes = tokens.select(topic("ids").alias("topic"), F.octet_length("ids").alias("size")).groupBy("topic").agg((F.sum("size") / 2).alias("tokens"))
    start, width = shard_edges({r["topic"]: r["tokens"] for r in sizes.collect()}, shard_tokens)

    @arrow_udf("int")
    def shard_of(ids: pa.Array, place: pa.Array) -> pa.Array:
        topics = np.array([telling_token(np.frombuffer(x.as_buffer(), np.uint16), shared_idf) for x in ids], np.int64)
        return pa.array((start[topics] + width[topics] * place.to_numpy()).astype(np.int32))

    def pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "ids"], kind="stable")
        own = [np.frombuffer(x, np.uint16) for x in rows["ids"]]
        ids, shard = rows["doc_id"].tolist(), int(rows["shard"].iloc[0])
        out = [
            (ids[d], start, length, zlib.crc32(own[d][start : start + length].astype("<u4").tobytes()), len(own[d]), (shard << 32) + sequence, offset)
            for d, start, length, sequence, offset in fill_windows(own, idf, window, query_terms)
        ]
        return pd.DataFrame(out, columns=[x.split()[0] for x in PIECES.split(", ")])

    # From 0 to 1, the same for a row whenever it is computed again.
    place = F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / (1 << 20)
    dealt = tokens.select("doc_id", "ids", shard_of("ids", place).alias("shard"))
    return dealt.groupBy("shard").applyInPandas(pack_shard, PIECES)
