"""Language identification by rank-order n-gram profiles.

A language is described by its most frequent character n-grams (one to three characters, words padded with
a blank) in order of frequency. A document is compared with each profile by the out-of-place distance: the
sum, over the document's own most frequent n-grams, of how far apart the two ranks are; an n-gram that the
profile lacks counts as far as can be.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Code points take 21 bits, so three of them fit a signed 64-bit n-gram code.
BITS = 21
UNKNOWN = "und"
RESULT = "struct<lang:string,score:double>"


@dataclass(frozen=True)
class Profiles:
    """``langs`` in order of name; ``grams[i]`` are the n-gram codes of ``langs[i]``, most frequent first."""

    langs: tuple[str, ...]
    grams: tuple[tuple[int, ...], ...]
    size: int


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def letter_codes(text: str) -> np.ndarray:
    """The text's lower-case letters as numbers, each run of anything else as one 0, a 0 at both ends."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.zeros(len(points) + 2, np.int64)
    codes[1:-1] = _letters()[points]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    return codes[keep]


def ngrams(codes: np.ndarray, base: int) -> np.ndarray:
    """Codes of all one- to three-character n-grams that hold a letter and don't cross a word's end."""
    one = codes[codes != 0]
    two = codes[:-1] * base + codes[1:]
    three = two[:-1] * base + codes[2:]
    return np.concatenate([one, two + base, three[codes[1:-1] != 0] + base + base * base])


def ranked(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` most frequent n-grams and their counts; ties go to the smaller code."""
    grams = np.sort(grams)
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(first, len(grams)))
    order = np.argsort(-counts, kind="stable")[:size]
    return grams[first[order]], counts[order]


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", size: int = 300, docs_per_lang: int = 4000
) -> Profiles:
    """Profiles from whole labelled texts.

    About ``docs_per_lang`` documents of each language are used, chosen by a hash of ``key``; rows without a
    language or text teach nothing. Profiles are small: ``size`` n-grams per language.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    per_lang = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not per_lang:
        return Profiles((), (), size)
    place = F.pmod(F.xxhash64("k"), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for k, n in per_lang.items() for x in (k, int(1e6 * min(1.0, docs_per_lang / n)) + 1)])
    sample = rows.where(place < share[F.col("lang")]).select("lang", "text")

    def count(batches):
        """Counts of one task, a row for each language and n-gram."""
        totals: dict[str, dict[int, int]] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = totals.setdefault(name, {})
                grams, counts = ranked(ngrams(letter_codes(value), 1 << BITS), None)
                for gram, n in zip(grams.tolist(), counts.tolist(), strict=True):
                    own[gram] = own.get(gram, 0) + n
        for name, own in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(own), pa.string()), pa.array(list(own), pa.int64()), pa.array(list(own.values()), pa.int64())],
                names=["lang", "gram", "n"],
            )

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.select("lang", "gram", F.row_number().over(by_count).alias("rank")).where(F.col("rank") <= size).collect()
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in per_lang}
    for r in top:
        found[r["lang"]].append((r["rank"], r["gram"]))
    langs = tuple(sorted(k for k, v in found.items() if v))
    return Profiles(langs, tuple(tuple(g for _, g in sorted(found[k])) for k in langs), size)


class Matcher:
    """Profiles laid out for fast comparison: letters are renumbered so that n-gram codes stay small."""

    def __init__(self, profiles: Profiles):
        self.profiles, self.size = profiles, profiles.size
        old = 1 << BITS
        unpacked = [[self._unpack(g, old) for g in grams] for grams in profiles.grams]
        letters = sorted({c for grams in unpacked for g in grams for c in g if c})
        self.base = len(letters) + 2  # 0: no letter, 1: a letter of no profile
        self.kind = np.int32 if self.base**3 + self.base**2 + self.base < 2**31 else np.int64
        self.number = np.ones(0x110000, self.kind)
        self.number[0] = 0
        for i, c in enumerate(letters):
            self.number[c] = i + 2
        codes = [[self._pack([int(self.number[c]) for c in g]) for g in grams] for grams in unpacked]
        self.known = np.array(sorted({c for x in codes for c in x}), self.kind)
        #: Rank of each known n-gram by language; the last row is for n-grams that no profile has.
        self.ranks = np.full((len(self.known) + 1, len(codes)), -1, np.int64)
        for i, own in enumerate(codes):
            self.ranks[np.searchsorted(self.known, own), i] = np.arange(len(own))

    @staticmethod
    def _unpack(gram: int, base: int) -> list[int]:
        if gram < base:
            return [gram]
        gram -= base
        if gram < base * base:
            return [gram // base, gram % base]
        gram -= base * base
        return [gram // base // base, gram // base % base, gram % base]

    def _pack(self, gram: list[int]) -> int:
        b = self.base
        return (gram[0], gram[0] * b + gram[-1] + b if len(gram) == 2 else 0, ((gram[0] * b + gram[1 % len(gram)]) * b + gram[-1]) + b + b * b)[len(gram) - 1]

    def match(self, text: str | None) -> tuple[str, float]:
        codes = letter_codes(text or "")
        if len(codes) < 2 or not self.profiles.langs:
            return UNKNOWN, 0.0
        grams, _ = ranked(ngrams(self.number[codes], self.kind(self.base)), self.size)
        at = np.searchsorted(self.known, grams)
        at[at == len(self.known)] = -1
        at[self.known[at] != grams] = len(self.known)
        theirs = self.ranks[at]
        apart = np.where(theirs < 0, self.size, np.abs(theirs - np.arange(len(grams))[:, None])).sum(0)
        best = int(np.argmin(apart))
        return self.profiles.langs[best], 1.0 - float(apart[best]) / (self.size * len(grams))


@functools.lru_cache(maxsize=4)
def _matcher(profiles: Profiles) -> Matcher:
    return Matcher(profiles)


def identify(text: Column, profiles: Profiles) -> Column:
    """``struct<lang, score>`` of each whole text.

    ``lang`` is the nearest profile's language (ties: the first by name), or ``und`` where the text is null,
    has no letter, or nothing was learned. ``score`` is 1 minus the mean out-of-place distance as a share of
    the greatest possible: 0 for text unlike every profile.
    """

    @arrow_udf(RESULT)
    def nearest(texts: pa.Array) -> pa.Array:
        matcher = _matcher(profiles)
        found = [matcher.match(x) for x in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return nearest(text)
