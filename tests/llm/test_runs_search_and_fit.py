"""Periodic runs, ranked search and best-fit packing against plain Python versions, on small made-up rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from volatica.llm.best_fit import best_fit, cuts, pack_best_fit, token_pieces
from volatica.llm.lexical_search import best_documents
from volatica.llm.runs import find_runs, lyndon_lengths, with_periodic_runs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "one", "ÉÉ éé-É_ß", "\x00 \r\n end ", "x" * 5000, "no no no no no no no", "river stone " * 4000]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "House", "river", "stone", "light", "when", "under"]) + rng.choice(["", "", "s", "ly", str(rng.randint(0, 40))]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    return [*ODD, *(prose(random.Random(i).randint(1, 120), i) for i in range(300)), *[prose(40, 999)] * 150]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns with the names that results have.
    rows = [(i, t, "en", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, runs string, offset int").repartition(3)


def test_lyndon_words_and_runs_equal_their_definitions():
    rng = random.Random(5)
    for _ in range(300):
        word = [rng.randint(0, rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 20))]
        plain = [max(n for n in range(1, len(word) - i + 1) if all(word[i : i + n] < word[i + k : i + n] for k in range(1, n))) for i in range(len(word))]
        assert lyndon_lengths(word) == plain
    for _ in range(300):
        word = []
        while len(word) < rng.randint(1, 90):
            phrase = [rng.randint(0, rng.choice([1, 2, 9])) for _ in range(rng.randint(1, 6))]
            word += phrase * rng.choice([1, 2, 4, 5, 7]) + phrase[: rng.randint(0, len(phrase))]
        plain = {}
        for q in range(1, len(word) // 4 + 1):
            start = 0
            for i in range(len(word)):
                if i + q >= len(word) or word[i] != word[i + q]:
                    if i + q - start >= max(6, 4 * q):
                        plain.setdefault((start, i + q - start), q)
                    start = i + 1
        assert find_runs(np.array(word)) == sorted((s, n, q) for (s, n), q in plain.items())


def test_a_run_collapses_to_its_first_phrase(spark):
    docs = spark.createDataFrame([(1, "go on and\ton and on  and on and on end", 7), (2, None, 7)], "doc_id long, text string, n_words int")
    one, none = with_periodic_runs(docs).orderBy("doc_id").collect()
    assert (one["n_words"], one["collapsed"], [tuple(r) for r in one["runs"]]) == (11, "go on and end", [(1, 9, 2)])
    assert (none["n_words"], none["collapsed"], none["runs"]) == (0, "", [])
    assert with_periodic_runs(docs.limit(0)).count() == 0


def test_best_documents_equal_a_full_ranking(spark, docs, texts):
    items = [(1, "The river, the stones and light3 under"), (2, prose(40, 999)), (3, None), (4, "nowhere"), (5, "HOUSE"), (5, "rivers É"), (None, "when ly")]
    rows = [r["doc_id"] for r in docs.collect()]
    found = {i: [re.sub("[A-Z]", lambda x: x[0].lower(), t) for t in TERM.findall(texts[i] or "")] for i in set(rows)}
    n_docs, n_terms = sum(1 for i in rows if found[i]), sum(len(found[i]) for i in rows)
    held = Counter(t for i in rows for t in set(found[i]))
    want = {}
    for item, text in items:
        want.setdefault(item, set()).update(re.sub("[A-Z]", lambda x: x[0].lower(), t) for t in TERM.findall(text or ""))
    expected = []
    for item, asked in want.items():
        scored = []
        for i in rows:
            tf, m = Counter(found[i]), 10 + 90 * len(found[i]) * n_docs // n_terms
            total = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in asked)
            if total > 0:
                scored.append((-total, i))
        expected += [(item, rank, i, -total) for rank, (total, i) in enumerate(sorted(scored)[:10], 1)]
    asked = spark.createDataFrame(items, "item_id long, text string")
    for block in (500, 2):
        got = [tuple(r[c] for c in ("item_id", "rank", "doc_id", "score")) for r in best_documents(docs, asked, block=block).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
    assert best_documents(docs.limit(0), asked).count() == 0
    assert best_documents(docs, asked.limit(0)).count() == 0


def test_best_fit_keeps_every_capacity():
    rng = np.random.default_rng(3)
    lengths = np.sort(rng.integers(1, 61, 600))[::-1]
    for capacity in [(100, 100, 10_000), (100, 3, 10_000), (100, 100, 4_000)]:
        sequence, offset = best_fit(lengths, capacity)
        for s in set(sequence.tolist()):
            own = sequence == s
            assert lengths[own].sum() <= capacity[0] and own.sum() <= capacity[1] and (lengths[own] ** 2).sum() <= capacity[2]
            assert sorted(offset[own]) == [0, *np.cumsum(lengths[own][np.argsort(offset[own])])[:-1]]
    assert len(set(best_fit(lengths, (100, 100, 10_000))[0].tolist())) == math.ceil(lengths.sum() / 100)
    with pytest.raises(ValueError):
        best_fit(np.array([5]), (10, 1, 24))


def test_packed_pieces_hold_every_token_once(spark, docs, texts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks, tokenizer = os.path.join(folder, "byte_bpe_50k.tiktoken"), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    cut = docs.select("doc_id", "offset", F.inline(token_pieces(F.col("text"), ranks, 256)))
    rows = pack_best_fit(cut, 256, shard_tokens=20_000).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert len(by_doc) == len(texts)
    for doc_id, own in by_doc.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        spans = sorted({(r["piece"], r["start"], r["length"]) for r in own})
        assert spans == [(k, *span) for k, span in enumerate(cuts(len(ids), 256))]
        assert len(ids) <= 256 or all(length == 256 for _, _, length in spans[1:])
        assert all(zlib.crc32(bytes(r["ids"])) == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes()) for r in own)
    for own in by_sequence.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert sum(r["length"] for r in own) <= 256
    assert pack_best_fit(cut.limit(0), 256).count() == 0
