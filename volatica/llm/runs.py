"""Periodic runs of words: stretches that repeat one phrase over and over, as broken scrapers and models write them.

1. Words that occur fewer than ``MIN_TIMES`` times in a stretch are in no run and cut it. What no such word cuts goes
   on; ordinary prose is gone by then.
2. The first phase of Baier's suffix sorter groups the places of each stretch by their longest Lyndon word, once
   under an order of the words and once under its inverse.
3. Every run holds such a word of its period's length under one of the two orders, several times in a row. The
   longest common extension to both sides gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: A run repeats its phrase at least so often and has at least so many words.
MIN_TIMES, MIN_WORDS = 4, 6
#: Cutting goes on for so many turns; what is left then is searched as it is.
TURNS = 12
FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:binary>"


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``letters``.

    Places start in one group for each letter. Groups are finished from the highest down. If the nearest
    unfinished place to the left of a group's members is followed by k of them, its Lyndon word grows by k of
    theirs, and it moves to a group directly above its own, higher for larger k.
    """
    rank = {x: k for k, x in enumerate(sorted(set(letters)))}
    group = [rank[x] for x in letters]
    members: list[list[int]] = [[] for _ in rank]
    for i, g in enumerate(group):
        members[g].append(i)
    size, below, above = [1] * len(rank), list(range(-1, len(rank) - 1)), list(range(1, len(rank) + 1))
    length = [0] * len(letters)
    # Place i stands at i + 1, and 0 for none. Finished places point left, unfinished ones to themselves.
    left = list(range(len(letters) + 1))
    at = len(rank) - 1
    while at >= 0:
        own, grown = [i for i in members[at] if group[i] == at], size[at]
        for i in own:
            length[i], left[i + 1] = grown, i
        followers: dict[int, int] = {}
        for i in own:
            while left[i] != i:
                left[i] = left[left[i]]
                i = left[i]
            if i:
                followers[i - 1] = followers.get(i - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in followers.items():
            moved.setdefault((group[j], times), []).append(j)
        for old, times in sorted(moved, reverse=True):
            new, higher = len(members), above[old]
            members.append(moved[old, times])
            size.append(size[old] + times * grown)
            below.append(old)
            above.append(higher)
            above[old] = new
            below[higher] = new
            for j in moved[old, times]:
                group[j] = new
        at = below[at]
    return length


def repetitive_stretches(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of the stretches that may hold runs: all their words occur ``MIN_TIMES`` times in them."""
    waiting = [(0, len(ids), 0)]
    while waiting:
        start, end, turn = waiting.pop()
        part = ids[start:end]
        if turn:
            part = np.unique(part, return_inverse=True)[1]
        rare = np.flatnonzero(np.bincount(part)[part] < MIN_TIMES) if end > start else part
        if turn == TURNS or not len(rare):
            if end - start >= MIN_WORDS:
                yield start, end
            continue
        edges = np.concatenate([[-1], rare, [end - start]])
        for k in np.flatnonzero(np.diff(edges) > MIN_WORDS):
            waiting.append((start + int(edges[k]) + 1, start + int(edges[k + 1]), turn + 1))


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of ``a`` and ``b`` agree."""
    most, done, step = min(len(a), len(b)), 0, 32
    while done < most:
        differs = a[done : min(most, done + step)] != b[done : min(most, done + step)]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + len(differs), step * 2
    return most


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a text of word numbers, by start and period."""
    found = set()
    for start, end in repetitive_stretches(ids):
        letters = ids[start:end].tolist()
        for order in (letters, [-x for x in letters]):
            period = np.array(lyndon_lengths(order), np.int64)
            at = np.arange(len(period))
            # A run of four periods holds its Lyndon word three times at least, wherever it starts.
            inside = at + 2 * period < len(period)
            at, p = at[inside], period[inside]
            again = (period[at + p] == p) & (period[at + 2 * p] == p)
            reached: dict[int, int] = {}
            for i, q in zip((at[again] + start).tolist(), p[again].tolist()):
                if i + 2 * q <= reached.get(q, 0):
                    continue
                last = i + q + common_length(ids[i:], ids[i + q :])
                first = i - common_length(ids[:i][::-1], ids[: i + q][::-1])
                reached[q] = last
                if last - first >= max(MIN_WORDS, MIN_TIMES * q):
                    found.add((first, last - first, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_of_text(text: bytes | None) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words, the runs, and the text with only the first repetition of each, words joined by one blank."""
    words = (text or b"").split()  # at ASCII white space
    n_words = len(words)
    number = {word: k for k, word in enumerate(dict.fromkeys(words))}
    runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, n_words))
    if runs:
        dropped = np.zeros(n_words + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)]
    return n_words, runs, b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """``struct<n_words, runs, collapsed>`` of a text.

    A run is a stretch of words with smallest period q, of at least ``MIN_WORDS`` words and ``MIN_TIMES`` periods,
    that no neighbouring word extends. ``runs`` lists their ``start`` (word number), ``length`` and ``period`` by start,
    then period. ``collapsed`` is the text without the words that a run holds after its first period, joined by
    single blanks. Words are separated by ASCII white space and compare exactly. A null text has no words.
    """

    @arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        rows = [runs_of_text(x.as_py()) for x in texts]
        runs = [[dict(zip(("start", "length", "period"), run)) for run in r[1]] for r in rows]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        fields = {"n_words": pa.array([r[0] for r in rows], pa.int64()), "runs": pa.array(runs, kind), "collapsed": pa.array([r[2] for r in rows], pa.binary())}
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return search(text.cast("binary"))


def with_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``n_words``, ``runs`` and ``collapsed`` of ``periodic_runs`` in place of ``text``.

    One row for each input row, repeated rows and empty tables included. Other columns of the three names are replaced.
    """
    found = docs.withColumn(text, periodic_runs(F.col(text)))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_words", "runs", "collapsed")]
    return found.select(*others, F.col(f"`{text}`.n_words"), F.col(f"`{text}`.runs"), F.col(f"`{text}`.collapsed").cast("string").alias("collapsed"))


def longest_run(runs: Column) -> Column:
    """The run of greatest length, of equal ones the first; null if there is none."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, x: F.when(x["length"] > best["length"], x).otherwise(best))
