"""Each stage of the corpus pipeline on small made-up documents with odd rows, and all of them in a row."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, shared int, id string"
WORDS = {
    "en": "the of and house river stone light when under garden winter morning letter window market".split(),
    "fr": "le la les des maison rivière pierre lumière quand sous jardin hiver matin lettre fenêtre".split(),
}
NOTICE = "please accept all of our cookies before you go on reading this page"


def prose(seed, lang="en", n=120):
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choice(WORDS[lang]) + str(rng.randint(0, 99) if rng.random() < 0.1 else "") for _ in range(20)) for _ in range(n // 20))


@pytest.fixture(scope="module")
def rows():
    texts = [(prose(i, "fr" if i % 3 == 0 else "en"), "fr" if i % 3 == 0 else "en") for i in range(60)]
    texts += [("spam " * 150, "en")] * 12 + [(None, None), ("", None), ("12 34 --", None), ("word", "en"), (prose(900, n=20_000), "en")]
    texts += [(prose(500), "en"), (prose(500), "en"), (prose(500) + " end", "en")]
    texts += [(prose(600 + i) + "\n" + NOTICE, "en") for i in range(8)]
    return [(i, t, lang, len(t or ""), 1, "x") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, docs, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int("spam" not in (r[1] or ""))) for r in rows if r[1]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def texts(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_language_keeps_prose(spark, docs, folder):
    kept = pipeline.known_language(spark, docs, folder)
    assert kept.columns == docs.columns
    found = texts(kept)
    assert set(range(60)) <= set(found) and not {72, 73, 74} & set(found)
    assert pipeline.known_language(spark, docs.limit(0), folder).count() == 0


def test_quality_drops_what_the_labels_call_bad(spark, docs, folder):
    kept = pipeline.good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    found = texts(kept)
    assert set(range(60)) <= set(found) and not set(range(60, 72)) & set(found)
    assert pipeline.good_quality(spark, docs.limit(0), folder).count() == 0


def test_lines_lose_the_notice_and_nothing_else(spark, docs, folder, rows):
    result = pipeline.unrepeated_lines(spark, docs, folder)
    assert result.columns == docs.columns and result.count() == docs.count()
    found = texts(result)
    assert all(found[r[0]] == (r[1] if r[1] is None else r[1].replace("\n" + NOTICE, "")) for r in rows if "spam" not in (r[1] or ""))
    assert pipeline.unrepeated_lines(spark, docs.limit(0), folder).count() == 0


def test_one_document_of_each_group_stays(spark, docs, folder):
    kept = pipeline.one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    found = sorted(r["doc_id"] for r in kept.collect())
    assert found == [*range(61), *range(72, 78), *range(80, 88)]
    assert pipeline.one_of_each_group(spark, docs.limit(0), folder).count() == 0


def test_the_whole_pipeline_packs_what_it_keeps(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    packed = {r["doc_id"] for r in pipeline.run(spark, folder).collect()}
    assert set(range(60)) <= packed and not {*range(60, 72), 72, 73, 74, 78, 79} & packed
