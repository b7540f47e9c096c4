"""URL filter: explicit rules first, then character models of accepted and rejected URLs.

Two variable-order Markov models give the chance of each next character after up to three characters before
it; where a context is rare, the shorter one counts more. A URL's score is the mean log ratio of its chances
as a rejected and as an accepted URL. URLs beyond a threshold set on the accepted examples are blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volatica.llm.common import materialize

ORDER = 4
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str


#: Words in host names of sites that sell bets, pills and the like: examples of URLs to reject.
UNWANTED_HOSTS = ("casino", "bet", "bets", "poker", "adult", "porn", "xxx", "sex", "pills", "viagra", "spam", "malware", "loan", "loans")


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits the host or a parent domain and the path's start."""
    chain = F
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        chain = chain.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
    return chain.otherwise(F.lit(None).cast("struct<rule:string,verdict:string>"))


def grams(text: Column) -> Column:
    """All n-grams of one to ``ORDER`` characters of a text between start and end marks."""
    marked = F.concat(F.lit("\x02"), text, F.lit("\x03"))
    size = F.char_length(marked)
    return F.flatten(F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(ORDER), size - i + 1)), lambda n: F.substr(marked, i, n))))


def learn_weights(examples: DataFrame, weight: float = 4.0) -> DataFrame:
    """``gram, w``: what each n-gram adds to the log ratio, from ``examples(text, rejected)``.

    A chance is ``(n(gram) + weight * chance after the shorter context) / (n(context) + weight)``. The log
    ratio of a whole text is then a plain sum over its n-grams: each adds what it changes against its shorter
    form, and as a context what it costs when the next character is new after it. The empty one is a context before
    every character. N-grams of no example add nothing.
    """
    rows = examples.select("rejected", F.explode(grams(F.col("text"))).alias("gram"))
    counts = materialize(rows.groupBy("gram").agg(F.count_if("rejected").alias("r"), F.count_if(~F.col("rejected")).alias("a")), "url_grams")
    size = F.char_length("gram")
    context, shorter = F.expr("left(gram, char_length(gram) - 1)"), F.expr("substr(gram, 2)")
    totals = counts.groupBy(context.alias("context")).agg(F.sum("r").alias("cr"), F.sum("a").alias("ca"))
    counts = materialize(counts.withColumn("context", context).withColumn("shorter", shorter).join(totals, "context"), "url_grams")
    chance = lambda n, total, p: (F.col(n) + weight * p) / (F.col(total) + weight)
    counted = ["gram", "r", "a", "cr", "ca", "pr0", "pa0"]
    with_chances = lambda df: df.select(*counted, chance("r", "cr", F.col("pr0")).alias("pr"), chance("a", "ca", F.col("pa0")).alias("pa"))
    last = found = with_chances(counts.where(size == 1).withColumns({"pr0": F.lit(1 / 256), "pa0": F.lit(1 / 256)}))
    for order in range(2, ORDER + 1):
        before = last.select(F.col("gram").alias("shorter"), F.col("pr").alias("pr0"), F.col("pa").alias("pa0"))
        last = with_chances(counts.where(size == order).join(before, "shorter"))
        found = found.unionByName(last)
    fresh = F.log((F.col("ca") + weight) / (F.col("cr") + weight))
    change = F.log(F.col("pr") / F.col("pa")) - F.log(F.col("pr0") / F.col("pa0")) - fresh
    as_context = totals.select(F.col("context").alias("gram"), fresh.alias("next"))
    weights = found.select("gram", change.alias("w")).join(as_context, "gram", "full_outer")
    total = F.coalesce("w", F.lit(0.0)) + F.when(size < ORDER, F.coalesce("next", F.lit(0.0))).otherwise(0.0)
    return weights.select("gram", total.alias("w"))


def log_ratios(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """``text, ratio``: the mean log ratio per character of each distinct text, above 0 if likelier rejected."""
    # A set number of partitions: texts are small, what they are taken apart into is not.
    n = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = materialize(texts.select("text").repartition(n, "text").distinct().withColumn("row", F.monotonically_increasing_id()), "url_texts")
    rows = numbered.repartition(n, "row").select("row", (F.char_length("text") + 2).alias("size"), F.explode(F.concat(F.array(F.lit("")), grams(F.col("text")))).alias("gram"))
    times = F.when(F.col("gram") == "", F.col("size")).otherwise(1)
    sums = rows.join(weights, "gram").groupBy("row").agg(F.sum(F.col("w") * times).alias("total"))
    ratio = F.coalesce("total", F.lit(0.0)) / (F.char_length("text") + 1)
    return numbered.join(sums, "row", "left").select("text", ratio.alias("ratio"))


def filter_urls(pages: DataFrame, rules: list[UrlRule], unwanted: tuple[str, ...] = UNWANTED_HOSTS, false_blocks: float = 0.001) -> DataFrame:
    """``page_id, host, path, rule, verdict, ratio`` of each page.

    The longest fitting rule decides; other URLs get the models' verdict. Rejected examples are URLs whose host
    name has an ``unwanted`` word as a part, accepted ones all others that no rule blocks. The threshold lets
    through all but ``false_blocks`` of the accepted examples, and lies midway to the rejected ones if they are apart. URLs without host and path, and all URLs if
    either kind of example is missing, are allowed by the models.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("text", F.concat("host", "path"))
    parts = F.split("host", r"[^a-z]+")
    rejected = F.arrays_overlap(parts, F.array(*[F.lit(w) for w in unwanted]))
    labelled = rows.select("text", rejected.alias("rejected"), "fit.verdict").where("text != '' and (rejected or verdict is distinct from 'block')")
    examples = labelled.select("text", "rejected")
    weights = materialize(learn_weights(examples), "url_weights")
    ratios = materialize(log_ratios(rows.where("text != ''"), weights), "url_ratios")
    known = examples.distinct().join(ratios, "text").groupBy("rejected")
    edges = F.percentile_approx("ratio", F.array(F.lit(false_blocks), F.lit(1 - false_blocks)), 10_000).alias("edges")
    limits = {r["rejected"]: r["edges"] for r in known.agg(edges).collect()}
    threshold = float("inf")
    if len(limits) == 2:  # midway between the two kinds where they are apart
        accepted, unwanted_from = limits[False][1], limits[True][0]
        threshold = (accepted + max(accepted, unwanted_from)) / 2
    scored = rows.join(ratios, "text", "left")
    blocked = F.coalesce(F.col("ratio") > threshold, F.lit(False))
    verdict = F.coalesce("fit.verdict", F.when(blocked, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "ratio")
