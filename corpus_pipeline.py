"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last return documents with
the columns they came with. ``run`` writes each stage's result as Parquet in the shared work folder, so a lost
executor or a restart never repeats the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatica.llm.common import materialize
from volatica.llm.jobs import table, vocabulary
from volatica.llm.language import UNKNOWN, identify, learn_profiles
from volatica.llm.line_templates import without_recurring_lines
from volatica.llm.near_duplicates import near_duplicates
from volatica.llm.packing import pack
from volatica.llm.quality_model import learn_quality, quality_score

#: Texts less like every language profile than this are no prose; clean texts of a few words reach 0.4.
MIN_LANGUAGE_SCORE = 0.2
MIN_QUALITY = 0.3


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; null texts and texts without letters go."""
    found = identify(F.col("text"), learn_profiles(docs))
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= MIN_LANGUAGE_SCORE))


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the quality labels, doesn't reject."""
    labels = table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return docs.where(quality_score(F.col("text"), learn_quality(docs, labels)) >= MIN_QUALITY)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without notices, menus and passages that recur across documents."""
    return without_recurring_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences of 1024 tokens."""
    return pack(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
