"""Quality classifier: a linear hinge-loss model on n-gram indicators scaled by class log-count ratios.

Features say which byte n-grams a text holds (two, three and four bytes, hashed), and how long its longest
runs of one repeated word are. Each indicator is scaled by the log ratio of its smoothed frequencies in the
two classes, vectors are brought to length one, and dual coordinate descent fits the separating plane. A
logistic curve fitted on rows kept aside turns margins into probabilities.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Hashed n-grams, followed by the indicators of repeated-word runs.
GRAM_BITS = 18
RUNS = (3, 4, 6, 9)
N_FEATURES = (1 << GRAM_BITS) + len(RUNS)
#: Bytes handled at once, so that memory doesn't grow with a text's length.
CHUNK = 1 << 20


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Weights by feature with the ratios already multiplied in, squared ratios, and the logistic curve."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float
    offset: float


@functools.cache
def _scratch() -> np.ndarray:
    return np.zeros(N_FEATURES, np.int32)


def _distinct(codes: np.ndarray) -> np.ndarray:
    """Each code once, without sorting: the last writer of a slot stands for it."""
    slot, order = _scratch(), np.arange(len(codes), dtype=np.int32)
    slot[codes] = order
    return codes[slot[codes] == order]


def features(text: str | None) -> np.ndarray:
    """Indices of the indicators that hold for the whole text; none for an empty one."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    found = []
    for start in range(0, len(data), CHUNK):
        part = data[start : start + CHUNK + 3].astype(np.uint32)
        two = part[:-1] * 256 + part[1:]
        three = two[:-1] * 256 + part[2:]
        four = three[:-1] * 256 + part[3:]
        hashed = np.concatenate([x * np.uint32(m) >> np.uint32(32 - GRAM_BITS) for x, m in ((two, 2654435761), (three, 2246822519), (four, 3266489917))])
        found.append(_distinct(hashed))
    if not found:
        return np.zeros(0, np.int32)
    codes = _distinct(np.concatenate(found)) if len(found) > 1 else found[0]
    longest = _longest_run(data)
    return np.concatenate([codes.astype(np.int32), np.array([(1 << GRAM_BITS) + i for i, n in enumerate(RUNS) if longest >= n], np.int32)])


def _longest_run(data: np.ndarray) -> int:
    """Most often that one blank-separated word follows itself, by length and byte sum."""
    ends = np.append(np.flatnonzero((data == 32) | (data == 10)), len(data))
    total = np.concatenate([[0], np.cumsum(data * np.uint64(2654435761) ^ np.uint64(97), dtype=np.uint64)])
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = (total[ends] - total[starts]) * np.uint64(64) + (ends - starts).astype(np.uint64)
    words = words[ends > starts]
    change = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1], [True]])) if len(words) else np.zeros(1, int)
    return int(np.diff(change).max(initial=0))


def fit_margin(rows: list[np.ndarray], ratio: np.ndarray, signs: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of the L1-loss linear SVM by dual coordinate descent.

    ``rows`` hold the indicators that each text has. Scaled by ``ratio`` to unit length, which is done at each use to save
    memory, they are its vector. One dual variable at a time moves to its optimum within 0 and ``cost``, and
    the weights follow.
    """
    weights, dual, random = np.zeros(N_FEATURES), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in random.permutation(len(rows)):
            where = rows[i]
            if not len(where):
                continue
            values = unit(ratio[where])
            slope = signs[i] * (weights[where] @ values) - 1.0
            new = min(max(dual[i] - slope, 0.0), cost)
            if new != dual[i]:
                weights[where] += (new - dual[i]) * signs[i] * values
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights


def unit(values: np.ndarray) -> np.ndarray:
    return values / np.sqrt(values @ values + 1e-12)


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of least log loss, by Newton steps with a small ridge."""
    theta = np.array([1.0, 0.0])
    x = np.stack([margins, np.ones_like(margins)], 1)
    n_good = good.sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (len(good) - n_good + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * theta)
        theta = theta - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(theta[0], 0.0)), float(theta[1])


def learn_quality(docs: DataFrame, labels: DataFrame, max_per_class: int = 4000) -> QualityModel:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, good boolean)``.

    At most ``max_per_class`` labelled rows of each class are used, chosen by a hash of the id, so what
    reaches the driver is bounded; the curve is then shifted to the class shares of all labels. Rows without
    a label teach nothing. With one class or none, every score is the share of good labels (1 without any).
    """
    labels = labels.select("doc_id", "good").where("doc_id is not null and good is not null")
    shares = {r["good"]: r["n"] for r in labels.groupBy("good").agg(F.count("*").alias("n")).collect()}
    n_good, n_bad = shares.get(True, 0), shares.get(False, 0)
    sides = [labels.where(side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class) for side in (F.col("good"), ~F.col("good"))]
    # Bounded by max_per_class, hence small enough to broadcast.
    sample = F.broadcast(sides[0].unionByName(sides[1]))

    @arrow_udf("array<int>")
    def indicators(texts: pa.Array) -> pa.Array:
        return pa.array([features(x) for x in texts.to_pylist()], pa.list_(pa.int32()))

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "good", indicators("text").alias("f")).toArrow() if n_good and n_bad else None
    if rows is None or len(set(rows["good"].to_pylist())) < 2:
        share = n_good / (n_good + n_bad) if n_good + n_bad else 1.0
        return QualityModel(np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32), 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    good = np.array(rows["good"].to_pylist())[order]
    held = [x.values.to_numpy() for x in rows["f"]]
    held = [held[i] for i in order]
    counts = [np.full(N_FEATURES, 1.0), np.full(N_FEATURES, 1.0)]
    for x, side in zip(held, good, strict=True):
        counts[int(side)][x] += 1
    ratio = np.log((counts[1] / (good.sum() + 2)) / (counts[0] / ((~good).sum() + 2)))
    square = ratio * ratio
    aside = np.arange(len(good)) % 5 == 0
    if len(set(good[aside].tolist())) < 2 or len(set(good[~aside].tolist())) < 2:
        aside = np.zeros(len(good), bool)
    signs = np.where(good, 1.0, -1.0)
    weights = fit_margin([x for x, a in zip(held, aside, strict=True) if not a], ratio, signs[~aside])
    test = aside if aside.any() else ~aside
    margins = np.array([weights[x] @ unit(ratio[x]) for x, a in zip(held, test, strict=True) if a])
    slope, offset = fit_logistic(margins, good[test])
    offset += float(np.log(n_good / n_bad) - np.log(good.sum() / (~good).sum()))
    return QualityModel((weights * ratio).astype(np.float32), square.astype(np.float32), slope, offset)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a whole text is good; null and empty texts get the curve's value at margin 0."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for i, x in enumerate(texts.to_pylist()):
            if len(found := features(x)):
                margins[i] = model.weights[found].sum() / np.sqrt(model.squares[found].sum() + 1e-12)
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30))))

    return score(text)
