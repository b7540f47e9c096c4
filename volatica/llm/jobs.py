"""The operators applied to a folder of landed tables: each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatica.llm import pieces
from volatica.llm.best_fit import pack_best_fit, token_pieces
from volatica.llm.common import fold
from volatica.llm.language import identify, learn_profiles
from volatica.llm.lexical_search import best_documents
from volatica.llm.licenses import scan_licenses
from volatica.llm.line_templates import without_recurring_lines
from volatica.llm.near_duplicates import near_duplicates
from volatica.llm.neighbours import nearest_neighbours
from volatica.llm.packing import pack
from volatica.llm.quality_model import learn_quality, quality_score
from volatica.llm.quality_rules import judge
from volatica.llm.runs import longest_run, with_periodic_runs
from volatica.llm.url_filter import UrlRule, filter_urls

#: Verdicts for whole domains and sections of sites; the longest rule that fits a URL wins.
URL_RULES = [UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, from a classifier fitted on four of five folds of the labels."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    model = learn_quality(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def merge_dropout_pieces(spark: SparkSession, tables_dir: str, seed: int = 1, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of each document under merge dropout, and whether they decode to the very text."""
    model = pieces.read_model(vocabulary("piece_bpe_32k.model", tokenizer_dir))
    docs = table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", "text", pieces.encode(F.col("text"), F.col("doc_id"), model, seed).alias("ids"))
    same = pieces.decode(F.col("ids"), model).eqNullSafe(F.col("text"))
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", same.alias("lossless"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and repetition counts of each document and the verdict of the rule cascade."""
    return judge(table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the URL models."""
    return filter_urls(table(spark, tables_dir, "pages"), URL_RULES)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs in many of them."""
    return without_recurring_lines(table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, from profiles learned on three of four folds."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    profiles = learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), width=3, percent=85)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return scan_licenses(table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, over all of them."""
    rows = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 100 == 0))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, related documents together."""
    return pack(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest one, and digests of all runs and of the collapsed text."""
    found = with_periodic_runs(docs.select("doc_id", "text"))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    longest = found.withColumn("longest", longest_run(F.col("runs")))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def fewest_sequences(spark: SparkSession, tables_dir: str, window: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into as few sequences as possible; only those longer than a sequence are cut."""
    docs = table(spark, tables_dir, "documents")
    cut = F.inline(token_pieces(F.col("text"), vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir), window))
    cut_docs = docs.select("doc_id", cut).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_best_fit(cut_docs, window)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
