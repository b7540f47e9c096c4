"""Near-duplicate documents: one-permutation hashing, banded buckets and star-shaped candidate links.

1. Each document becomes the set of its distinct word shingles, and one hash per shingle fills a fixed number
   of bins with their smallest hash (one permutation). An empty bin copies a randomly chosen filled one, which
   keeps the chance that two bins agree equal to the similarity (optimal densification).
2. Documents with equal sets form one class, of which only one goes on.
3. Classes that agree in all bins of a band share a bucket. A bucket with m members gives m - 1 links, from
   each to the bucket's centre, never all pairs. Bands are wide, so that texts with little in common hardly ever
   meet; a pair of 80 % similarity agrees in none of them about once in 200,000 times.
4. Each link is confirmed on the full shingle sets, and confirmed links join classes into components.
   Buckets that still hold several components get another centre, until a round joins nothing more. A round
   goes on with the components of the one before and with the buckets that are still split.
5. Among the members of buckets that are still split, every pair of different components that can reach the
   similarity is found by its rarest shingles and confirmed as well.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from volatica.llm.common import materialize

BANDS, BAND_BINS = 40, 6
BINS = BANDS * BAND_BINS
#: Bytes of text hashed at once.
CHUNK = 1 << 20
SKETCH = "struct<n:long,set_key:binary,bands:array<long>>"


@functools.cache
def _tables() -> dict[str, np.ndarray]:
    """Fixed random numbers: a value for each byte (A-Z as a-z), powers of an odd base and their inverses."""
    random = np.random.default_rng(20240229)
    byte = random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    byte[65:91] = byte[97:123]
    blank = np.zeros(256, bool)
    blank[[32, 9, 10, 11, 12, 13]] = True
    base = 0x9E3779B97F4A7C15
    powers = lambda b: np.multiply.accumulate(np.array([1] + [b] * CHUNK, np.uint64))
    donors = random.integers(0, BINS, (400, BINS))
    return {"byte": byte, "blank": blank, "up": powers(base), "down": powers(pow(base, -1, 2**64)), "donors": donors, "mix": random.integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)}


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 ``data``; words are runs without ASCII blanks, A-Z taken as a-z."""
    t, found, start = _tables(), [], 0
    while start < len(data):
        end = min(start + CHUNK, len(data))
        part = data[start:end]
        if end < len(data) and not t["blank"][data[end]]:  # cut between words
            gaps = np.flatnonzero(t["blank"][part])
            if len(gaps):
                part = part[: gaps[-1] + 1]
            else:  # one word longer than a chunk
                more = np.flatnonzero(t["blank"][data[end:]])
                stop = end + int(more[0]) if len(more) else len(data)
                found.append(np.frombuffer(hashlib.blake2b(data[start:stop].tobytes().lower(), digest_size=8).digest(), np.uint64))
                start = stop
                continue
        start += len(part)
        word = ~t["blank"][part]
        edge = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]])))
        first, last = edge[::2], edge[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(t["byte"][part] * t["up"][: len(part)], dtype=np.uint64)])
        found.append(_mixed((total[last] - total[first]) * t["down"][first] + (last - first).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``width`` words; a shorter text is one shingle, one without words none."""
    words = word_hashes(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))
    if not len(words):
        return words
    width, mix = min(width, len(words)), _tables()["mix"]
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = (total ^ words[i : len(words) - width + 1 + i]) * mix[i % 8]
    return np.unique(_mixed(total + np.uint64(width)))


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """One-permutation sketch of a non-empty sorted set: the smallest hash of each bin, empty bins filled."""
    edges = (np.arange(BINS + 1, dtype=np.float64) * (2.0**64 / BINS)).clip(max=2.0**64 - 2048).astype(np.uint64)
    at = np.searchsorted(shingles, edges)
    at[-1] = len(shingles)
    filled = at[1:] > at[:-1]
    values = shingles[np.minimum(at[:-1], len(shingles) - 1)]
    donor, wanting = np.arange(BINS), ~filled
    for choice in _tables()["donors"]:
        if not wanting.any():
            break
        hit = wanting & filled[choice]
        donor[hit] = choice[hit]
        wanting &= ~hit
    donor[wanting] = np.flatnonzero(filled)[0]
    return values[donor]


def sketch(text: Column, width: int) -> Column:
    """``struct<n, set_key, bands>``: set size, a 128-bit key of the whole set, and one hash per band."""

    @arrow_udf(SKETCH)
    def sketches(texts: pa.Array) -> pa.Array:
        sizes, keys, bands = [], [], []
        for x in texts.to_pylist():
            own = shingle_set(x, width)
            sizes.append(len(own))
            if not len(own):
                keys.append(None)
                bands.append(None)
                continue
            keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            bins = bin_minima(own).reshape(BANDS, BAND_BINS)
            total = np.arange(1, BANDS + 1, dtype=np.uint64)
            for i in range(BAND_BINS):
                total = _mixed(total * np.uint64(0x9E3779B97F4A7C15) ^ bins[:, i])
            bands.append(total.view(np.int64))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["n", "set_key", "bands"])

    return sketches(text)


def shingles(text: Column, width: int) -> Column:
    @arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(x, width).view(np.int64) for x in texts.to_pylist()], pa.list_(pa.int64()))

    return sets(text)


def confirmed(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The components ``ca, cb`` of those ``links(a, b, ca, cb)`` whose full sets reach the similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    alike = links.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("sa") + F.size("sb") - both))
    return alike.select("ca", "cb").distinct()


def links_between(x: Column, y: Column) -> list[Column]:
    """Columns ``a, b, ca, cb`` of a link between two members ``struct<id, component, ...>``, the smaller id first."""
    ends = [F.struct(m["id"].alias("id"), m["component"].alias("component")) for m in (x, y)]
    a, b = F.least(*ends), F.greatest(*ends)
    return [a["id"].alias("a"), b["id"].alias("b"), a["component"].alias("ca"), b["component"].alias("cb")]


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """``(id, component)`` of every id of ``links(a, b)`` but the smallest ones reachable, which are the components.

    Alternates two steps until nothing changes: larger neighbours of a node link to its smallest neighbour,
    then smaller ones do. Each round at least about halves the distances; no group is gathered in one task.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), name)
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        small = joined.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*").where("u != v").distinct()
        links = materialize(small, name)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == seen or not now[0]:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = now


def possible_links(members: DataFrame, sets: DataFrame, percent: int, block: int = 1000) -> DataFrame:
    """Links ``a, b, ca, cb``: a superset of the pairs of ``members(id, component)`` that are alike across components.

    Order all shingles, those of a single component first, then by how many sets hold them. Similar sets agree
    in so many shingles that the first common one comes early in both, so only these first ones are joined.
    """
    rows = members.join(sets, "id").select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = rows.groupBy("shingle").agg(F.count("*").alias("held"), F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    own = F.array_sort(F.collect_list(F.struct("held", "shingle"))).alias("own")
    listed = rows.join(held, "shingle").groupBy("id", "component", "n").agg(own)
    first = F.size("own") + 1 - F.ceil(F.col("n") * percent / 100).cast("int")
    listed = listed.withColumn("first", first).where("first > 0")
    early = listed.select("id", "component", "n", F.size("own").alias("size"), F.posexplode(F.slice("own", 1, F.col("first"))).alias("at", "x"))
    early = materialize(early.select("id", "component", "n", (F.col("size") - F.col("at")).alias("rest"), "x.shingle"), "near_duplicate_early")
    # Of two different components one isn't the shingle's most frequent. Frequent shingles are joined block by block.
    often = early.groupBy("shingle").agg(F.mode("component").alias("main"), F.count("*").alias("held"), F.count_distinct("component").alias("kinds")).where("kinds > 1")
    blocks = F.ceil(F.col("held") / block).cast("int")
    early = early.join(often.select("shingle", "main", blocks.alias("blocks")), "shingle")
    mine, every = F.pmod(F.xxhash64("id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    x = early.where("component != main").select("shingle", mine.alias("i"), every.alias("j"), F.struct("id", "component", "n", "rest").alias("x"))
    y = early.select("shingle", every.alias("i"), mine.alias("j"), F.struct("id", "component", "n", "rest").alias("y"))
    enough = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.n") + F.col("y.n"))
    pairs = x.join(y, ["shingle", "i", "j"]).where((F.col("x.component") != F.col("y.component")) & enough)
    return pairs.select(*links_between(F.col("x"), F.col("y"))).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Component of each document under links of at least ``percent`` similarity of their word shingles.

    Returns ``doc_id, n_shingles, component_id, kept``, one row for each input row: the size of its set, the
    smallest id reachable (its own if unlinked), and whether that is its own. Texts that are null or without
    words have an empty set and no links. Equal texts are always linked, repeated rows get the same result.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = materialize(source.select("id", sketch(F.col("text"), width).alias("s")).select("id", "s.*"), "near_duplicate_sketches")
    classes = rows.where("n > 0").groupBy("set_key").agg(F.min("id").alias("rep"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    classes = materialize(classes, "near_duplicate_classes")
    posted = classes.select(F.col("rep").alias("id"), "n", F.explode("bands").alias("bucket"))
    shared = posted.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    split = materialize(posted.join(shared, "bucket").withColumn("component", F.col("id")), "near_duplicate_buckets")
    # The text most like the others of its buckets makes the best centre: edited copies agree with it first.
    weight = split.groupBy("id").agg(F.sum("size").alias("weight"))
    needed = split.select("id").distinct()
    sets = materialize(source.join(needed, "id", "left_semi").dropDuplicates(["id"]).select("id", shingles(F.col("text"), width).alias("shingles")), "near_duplicate_sets")
    split, order = split.join(weight, "id").drop("size"), F.struct("weight", -F.col("id"))
    joined, turn = None, 0
    while True:
        centres = split.groupBy("bucket").agg(F.max_by(F.struct("id", "n", "component"), order).alias("centre"))
        fits = 100 * F.least("n", "centre.n") >= percent * F.greatest("n", "centre.n")
        pairs = split.join(centres, "bucket").where((F.col("component") != F.col("centre.component")) & fits)
        links = pairs.select(*links_between(F.struct("id", "component"), F.col("centre"))).distinct()
        found = materialize(confirmed(links, sets, percent), "near_duplicate_links")
        if not found.take(1):
            break
        merged = components(found.toDF("a", "b"))
        joined = merged if joined is None else materialize(_relabelled(joined, merged).unionByName(merged), "near_duplicate_joined")
        split = _relabelled(split, merged).select("id", "n", "bucket", "component")
        several = split.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
        split = materialize(split.join(several, "bucket", "left_semi"), "near_duplicate_split")
        turn += 1
        order = F.xxhash64("id", "bucket", F.lit(turn))
    rest = split.select("id", "component").distinct()
    found = materialize(confirmed(possible_links(rest, sets, percent), sets, percent), "near_duplicate_links")
    merged = components(found.toDF("a", "b"))
    joined = merged if joined is None else _relabelled(joined, merged).unionByName(merged)
    # Written first, so that the join below can split the copies of one text over several tasks.
    named = classes.select("set_key", F.col("rep").alias("id")).join(joined, "id", "left")
    named = materialize(named.select("set_key", F.coalesce("component", "id").alias("component")), "near_duplicate_named")
    component = F.coalesce("component", "id")
    return rows.select("id", "n", "set_key").join(named, "set_key", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _relabelled(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with each ``component`` that ``merged(id, component)`` joined to another one renamed to that."""
    names = merged.select(F.col("id").alias("component"), F.col("component").alias("now"))
    return rows.join(names, "component", "left").withColumn("component", F.coalesce("now", "component")).drop("now")
