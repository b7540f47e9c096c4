"""Line de-duplication with a fixed-depth tree of line templates.

The tree sends a line down by its number of words, then by its first words, to a leaf. A word that holds a digit is
the field ``<*>`` everywhere. Where a leaf gets several different lines, it generalises them: a word that few of them have
at its place becomes a field too, so that "welcome back Ada, here is what your friends wrote today" is one template with any name.
Templates that recur across documents (notices, menus) are dropped from all of them. A line of many words never
recurs by chance, so such a passage goes if even two documents share it.

Copies of whole documents are no evidence of a notice: a document counts only if enough of it is new, that is, in
no document of a smaller id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volatica.llm.common import materialize

DEPTH = 3
FIELD = "<*>"
#: A word with a digit, looked for at the starts of words only.
FIELD_WORD = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*"
#: A line is generalised only if so many of its words, and this part of them, stay: lines of a few common words agree by chance.
MIN_CONSTANT_WORDS = 8
MIN_CONSTANT_PART = 0.75


def words(line: Column) -> Column:
    """Number of blank-separated words of a trimmed line."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def with_fields(line: Column) -> Column:
    """``line`` with fields in place of words that hold a digit."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, FIELD_WORD, FIELD)).otherwise(line)


def leaf(line: Column, depth: int) -> Column:
    """The leaf that a line with fields reaches."""
    return F.xxhash64(words(line), F.substring_index(line, " ", depth))


def text_lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), F.trim)


def document_lines(docs: DataFrame, min_words: int, depth: int) -> DataFrame:
    """``doc_id, leaf, line, words, chars, all_chars``: the different lines of each document, as hashes.

    Lines of fewer than ``min_words`` words are one line together, without a leaf: they tell copies from
    other documents, but recur by chance.
    """
    parts = lambda x: F.struct(leaf(x, depth).alias("leaf"), F.xxhash64(x).alias("line"), words(x).alias("words"), F.char_length(x).alias("chars"))
    long = F.transform(F.filter("lines", lambda x: words(x) >= min_words), parts)
    short = F.array_join(F.filter("lines", lambda x: words(x) < min_words), "\n")
    rest = F.struct(F.lit(None).cast("long").alias("leaf"), F.xxhash64(short, F.lit("short")).alias("line"), F.lit(0).alias("words"), F.char_length(short).alias("chars"))
    found = docs.where("text is not null").select("doc_id", F.array_distinct(F.transform(text_lines(F.col("text")), with_fields)).alias("lines"))
    found = found.select("doc_id", F.concat(long, F.array(rest)).alias("lines"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    return found.select("doc_id", total.alias("all_chars"), F.inline("lines"))


def generalised(docs: DataFrame, lines: DataFrame, min_lines: int, depth: int) -> DataFrame:
    """``line, template``: lines that differ from others in their leaf only in fields.

    A word stays if at least ``min_lines`` different lines of the leaf have it at its place. Only leaves of so many
    different lines are looked at, so most text is not split into words.
    """
    fit = lines.where(F.col("words") >= MIN_CONSTANT_WORDS + 1).select("leaf", "line").distinct()
    leaves = materialize(fit.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_lines).select("leaf"), "line_leaves")
    long = F.filter(text_lines(F.col("text")), lambda x: words(x) > MIN_CONSTANT_WORDS)
    texts = docs.where("text is not null").select(F.explode(F.array_distinct(F.transform(long, with_fields))).alias("text"))
    texts = texts.withColumn("leaf", leaf(F.col("text"), depth)).join(leaves, "leaf", "left_semi").distinct()
    placed = materialize(texts.select("leaf", F.xxhash64("text").alias("line"), F.posexplode(F.split("text", " ")).alias("at", "word")), "line_words")
    common = placed.groupBy("leaf", "at", "word").agg(F.count("*").alias("n")).where(F.col("n") >= min_lines)
    # Lines of which too little stays are left out before their words are put together again.
    kept = placed.join(common.drop("n"), ["leaf", "at", "word"]).groupBy("leaf", "line").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("kept"))
    sizes = placed.groupBy("line").agg((F.max("at") + 1).alias("words"))
    enough = (F.size("kept") >= MIN_CONSTANT_WORDS) & (F.size("kept") >= MIN_CONSTANT_PART * F.col("words")) & (F.size("kept") < F.col("words"))
    return kept.join(sizes, "line").where(enough).select("line", F.xxhash64("leaf", "kept").alias("template"))


def recurring_lines(docs: DataFrame, min_docs: int = 5, min_words: int = 4, passage_words: int = 50, new: float = 0.2, depth: int = DEPTH) -> DataFrame:
    """``doc_id, recurring``: hashes of the lines of each document whose template recurs across documents."""
    lines = materialize(document_lines(docs, min_words, depth), "lines")
    template = F.coalesce("template", "line").alias("template")
    lines = lines.join(generalised(docs, lines, min_docs, depth), "line", "left").select("doc_id", "line", "words", "chars", "all_chars", template)
    first = lines.groupBy("template").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # Written out, so that the join with all lines can split a very common template.
    first = materialize(first.select("template", "first"), "shared_templates")
    shared = F.collect_set(F.struct("template", "line", "words", "chars", (F.col("first") < F.col("doc_id")).alias("old"))).alias("shared")
    templates = F.collect_set(F.when(F.col("words") > 0, F.struct("template", "words"))).alias("templates")
    by_doc = lines.join(first, "template").groupBy("doc_id").agg(shared, templates, F.max("all_chars").alias("all_chars"))
    old = F.aggregate("shared", F.lit(0).cast("long"), lambda n, x: n + F.when(x["old"], x["chars"]).otherwise(0))
    by_doc = materialize(by_doc.select("doc_id", (old > (1 - new) * F.col("all_chars")).alias("copy"), "shared", "templates"), "shared_lines")
    counts = by_doc.where("not copy").select(F.inline("templates")).groupBy("template").agg(F.count("*").alias("n"), F.max("words").alias("words"))
    recurring = counts.where((F.col("n") >= min_docs) | ((F.col("n") >= 2) & (F.col("words") >= passage_words)))
    recurring = materialize(recurring.select("template"), "recurring_templates")
    each = by_doc.select("doc_id", F.inline("shared")).where("words > 0").select("doc_id", "template", "line")
    return each.join(recurring, "template", "left_semi").groupBy("doc_id").agg(F.collect_set("line").alias("recurring"))


def without_recurring_lines(
    docs: DataFrame, min_docs: int = 5, min_words: int = 4, passage_words: int = 50, new: float = 0.2, depth: int = DEPTH
) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``; ``n_chars``, if there, follows.

    A line of ``min_words`` words or more goes if its template is in ``min_docs`` documents, or in two and it has
    ``passage_words`` words. Documents of which less than the part ``new`` is new don't count, but lose what recurs in others.
    So copies stay alike, and whole but for notices; de-duplication of whole documents can find them.
    Null and empty texts stay as they are, repeated rows are treated alike and count once, an empty table gives no rows.
    ``docs`` may have any other columns.
    """
    found = recurring_lines(docs.select("doc_id", "text"), min_docs, min_words, passage_words, new, depth)
    # In a struct, the documents' columns can have any names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = rows.join(found, F.col("doc.doc_id") == F.col("doc_id"), "left")
    goes = lambda x: (words(x) >= min_words) & F.array_contains("recurring", F.xxhash64(with_fields(x)))
    left = F.array_join(F.filter(text_lines(F.col("doc.text")), lambda x: ~goes(x)), "\n")
    joined = joined.select("doc", "recurring", F.when(F.col("recurring").isNull(), F.col("doc.text")).otherwise(left).alias("text"))
    length = F.when(F.col("recurring").isNull(), F.col("doc")["n_chars"]).otherwise(F.char_length("text").cast("long")) if "n_chars" in docs.columns else None
    changed = {"text": F.col("text"), "n_chars": length}
    return joined.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
