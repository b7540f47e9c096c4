"""Packing into few sequences: vector best fit.

Long documents are cut, all others stay whole. Every sequence has three capacities: tokens, number of pieces, and the
cost of attention within its pieces (the sum of their squared lengths). Pieces are placed from the longest down, each
into the sequence that has room in all three and whose weighted residual norm is smallest afterwards; a piece that fits
nowhere opens a sequence. Pieces are dealt over shards of many sequences each, of which only the last can stay half
empty.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from volatica.llm.common import materialize
from volatica.llm.packing import END, _encoder

#: How much each capacity counts in the residual norm: room for tokens decides, the others mostly settle ties.
WEIGHTS = (1.0, 0.001, 0.001)


def cuts(n_tokens: int, window: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: all are ``window`` long but the first, which may be shorter."""
    first = n_tokens % window or min(window, n_tokens)
    return [(0, first), *((start, window) for start in range(first, n_tokens, window))]


def token_pieces(text: Column, ranks_path: str, window: int) -> Column:
    """``array<struct<piece, start, length, ids>>`` of a text; ``ids`` are little-endian 32-bit numbers.

    ``ranks_path`` names a byte-level vocabulary in rank form. The ids of a text end with id 0; null and empty
    texts have that id only.
    """
    with open(os.fspath(ranks_path), "rb") as file:
        ranks = file.read()

    @arrow_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, offsets, rows = _encoder(ranks), [0], []
        for text in texts:
            ids = np.append(np.frombuffer(encoder.encode(text.as_py() or ""), np.uint16), END).astype("<u4")
            rows += [(k, start, length, ids[start : start + length].tobytes()) for k, (start, length) in enumerate(cuts(len(ids), window))]
            offsets.append(len(rows))
        columns = list(zip(*rows)) or [()] * 4
        types = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
        values = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return encode(text)


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece of ``lengths``, which has to fall from the longest to the shortest."""
    demand = np.stack([lengths, np.ones_like(lengths), lengths * lengths]).astype(np.int64)
    whole = np.array(capacity, np.int64)
    scale = np.sqrt(np.array(weights)) / whole
    if len(lengths) and (demand.max(axis=1) > whole).any():
        raise ValueError("a piece fits in no sequence")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, names, used, opened = np.zeros((3, len(lengths)), np.int64), np.zeros(len(lengths), np.int64), 0, 0
    shortest = demand[:, -1:] if len(lengths) else demand
    for i in range(len(lengths)):
        need = demand[:, i]
        left = room[:, :used] - need[:, None]
        fits = (left >= 0).all(axis=0)
        if fits.any():
            norm = ((left * scale[:, None]) ** 2).sum(axis=0)
            norm[~fits] = np.inf
            at = int(norm.argmin())
        else:
            at, used = used, used + 1
            room[:, at], names[at], opened = whole, opened, opened + 1
        sequence[i], offset[i] = names[at], whole[0] - room[0, at]
        room[:, at] -= need
        if (room[:, at] < shortest[:, 0]).any():  # nothing more fits: the last open one takes its place
            used -= 1
            room[:, at], names[at] = room[:, used], names[used]
    return sequence, offset


def pack_best_fit(
    pieces: DataFrame,
    window: int,
    max_pieces: int | None = None,
    max_attention: int | None = None,
    length: str = "length",
    shard_tokens: int = 4_000_000,
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence holds each piece, and where it starts there.

    A sequence has at most ``window`` tokens, ``max_pieces`` pieces and an attention cost of ``max_attention``;
    by default these two never refuse what the window takes. Pieces have to be 1 to ``window`` tokens long. Repeated rows are
    packed as often as they occur, an empty table gives no rows. Other columns stay, but for those of the two names.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = materialize(pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("piece"), F.col(f"`{length}`").alias("length"), F.monotonically_increasing_id().alias("row")), "best_fit_pieces")
    n_shards = int((rows.agg(F.sum("length")).first()[0] or 0) // shard_tokens) + 1
    capacity = (window, max_pieces or window, max_attention or window * window)

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "row"], ascending=[False, True])
        sequence, offset = best_fit(shard["length"].to_numpy(np.int64), capacity)
        return pd.DataFrame({"row": shard["row"], "sequence_id": (int(shard["shard"].iloc[0]) << 32) + sequence, "offset": offset, "piece": shard["piece"]})

    # The rows of a shard are a random part of all, whatever copies and repeated keys there are.
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(n_shards)))
    schema = StructType([StructField("row", LongType()), StructField("sequence_id", LongType()), StructField("offset", LongType()), rows.schema["piece"]])
    return dealt.groupBy("shard").applyInPandas(pack_shard, schema).select("piece.*", "sequence_id", "offset")
