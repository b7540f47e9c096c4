"""Rule-based text quality as a short-circuit cascade.

Each rule is a condition under which a document fails. A small sample gives every rule's cost and how many
documents it rejects; rules then run in order of rejections per cost, and a document that has failed one rule
skips the others. The order changes the speed, never which documents are kept.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volatica.llm.common import let

BLANKS = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over ``text`` and the columns of :func:`measured`."""

    name: str
    fails: str


def characters(kind: str) -> str:
    """SQL for how many characters of the text belong to a class of a regular expression."""
    return f"(char_length(text) - char_length(regexp_replace(text, r'{kind}+', '')))"


#: A document fails where symbols, capitals, marks or repeated lines take the place of prose.
RULES = (
    Rule("long_words", "word_chars > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * size(split(text, '\\n'))"),
    Rule("capitals", f"10 * {characters('[A-ZÀ-ÖØ-Þ]')} > 3 * word_chars"),
    Rule("exclamations", f"10 * {characters('[!]')} > n_words"),
    Rule("few_letters", f"10 * {characters('[^\\s0-9#*$%&|<>!?.,;:(){}=_/+-]')} < 6 * word_chars"),
    Rule("unfinished_lines", "10 * (size(split(text, r'(?:[.][.][.]|…)(?:\\n|$)')) - 1) > 3 * size(split(text, '\\n'))"),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows found twice or more in ``words``."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        twice = let(placed, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
        starts = F.sort_array(F.transform(F.filter(twice, lambda x: x.isNotNull()), lambda x: x["at"]))
        spans = let(starts, lambda p: F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, x: total + x)

    hashes = F.transform(words, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))
    windows = F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def measured(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id, text`` and the counts that rules use: words, their characters, symbols, repeated lines and words.

    Words are runs without ASCII blanks. A null text counts as an empty one, with counts of 0.
    """
    source = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", BLANKS), "")
    counts = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words")
        ),
    )
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(NOT_BLANK))
    repeated = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    symbols = F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))
    return source.select("doc_id", "text", counts.alias("c"), symbols.cast("long").alias("n_symbols"), repeated.cast("long").alias("n_dup_lines")).select(
        "doc_id", "text", "c.n_words", "c.word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words"
    )


def by_rejections_per_cost(sample: DataFrame, rules: tuple[Rule, ...], repeats: int = 20) -> list[Rule]:
    """Rules in the order in which to run them, from their time and rejections on a sample of measured rows.

    Each rule judges every row ``repeats`` times in one job, and the time of a rule that does next to nothing is
    taken off, so that what is left is the rule's own work. Of equal worth, the cheaper rule comes first.
    """
    sample = sample.persist()
    rows = sample.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def tried(fails: str) -> tuple[float, int]:
        times = []
        for _ in range(2):
            begun = time.perf_counter()
            rejected = rows.agg(F.count_if(F.expr(fails))).first()[0]
            times.append(time.perf_counter() - begun)
        return min(times), rejected

    try:
        sample.count()
        idle = min(tried("n_words < 0")[0] for _ in range(2))
        found = [(rule, *tried(rule.fails)) for rule in rules]
    finally:
        sample.unpersist()
    costs = {rule: max(seconds - idle, 1e-3) for rule, seconds, _ in found}
    return [rule for rule, _, rejected in sorted(found, key=lambda x: (-x[2] / costs[x[0]], costs[x[0]]))]


def first_failure(rules: list[Rule]) -> Column:
    """Name of the first rule that a row fails, null if none; later rules aren't computed."""
    chain = F
    for rule in rules:
        chain = chain.when(F.expr(rule.fails), F.lit(rule.name))
    return chain.otherwise(F.lit(None).cast("string"))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeat_percent: int = 50, sample_rows: int = 1000) -> DataFrame:
    """Counts and verdict of each document: ``base_failed``, the first ``failed_rule`` of the cascade, ``kept``.

    ``base_failed`` holds for texts of fewer than ``min_words`` words or where repeated windows cover more than
    ``max_repeat_percent`` of them; such documents skip the cascade. A random sample of about ``sample_rows`` rows
    serves to order the rules. Repeated rows are judged alike, an empty table gives no rows.
    """
    rows = measured(docs)
    part = min(1.0, sample_rows / max(1, docs.count()))
    order = by_rejections_per_cost(measured(docs.sample(part, seed=1)), rules)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = rows.withColumn("base_failed", base_failed).withColumn("failed_rule", F.when(~F.col("base_failed"), first_failure(order)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()).drop("text")
