"""Allowing and blocking web addresses by fixed rules and by rules mined from labelled ones."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm.scratch import Scratch
from riskscreen.sources.tables import read_table

MIN_SUPPORT = 0.01
PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_host(url: str) -> Column:
    """The text between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, PARTS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str) -> Column:
    """The text after the host up to the next ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: str, path: str, rules: Sequence[tuple[str, str]], part: int) -> Column:
    """Verdict (part 0) or text (part 1) of the longest rule that fits, or null.

    A rule `example.net/en/` fits example.net and all its subdomains where the path
    starts with /en/.
    """
    cases = []
    for rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = rule[1].partition("/")
        inside = (F.col(host) == name) | F.col(host).endswith("." + name)
        cases.append(F.when(inside & F.col(path).startswith("/" + start), F.lit(rule[part])))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def url_tokens(host: str, path: str, url: str) -> Column:
    """What describes an address: the labels of its host with their depth, path segments, and query keys."""
    labels = F.reverse(F.split(host, "\\."))
    labels = F.transform(labels, lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), x))
    steps = F.filter(F.split(path, "/"), lambda x: x != "")
    steps = F.transform(steps, lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    keys = F.regexp_extract_all(F.coalesce(F.col(url), F.lit("")), F.lit("[?&]([^=&#]+)"), 1)
    keys = F.transform(keys, lambda x: F.concat(F.lit("query:"), x))
    return F.array_distinct(F.concat(labels, steps, keys))


def companions(labelled: DataFrame, min_support: float) -> list[list[str]]:
    """Sets of frequent tokens that always occur together in the labelled rows, each in order.

    Tokens count as companions if the number of rows that have them and two hashes of those
    rows agree. A frequent token lies in min_support of the rows, so there are at most
    tokens per row / min_support of them.
    """
    held = labelled.withColumn("row", F.monotonically_increasing_id()).select("row", F.explode("tokens").alias("token"))
    hashes = F.bit_xor(F.xxhash64("row")).alias("a"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("b")
    sets = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"), *hashes).where(F.col("n") >= min_support * labelled.count())
    groups = sets.groupBy("n", "a", "b").agg(F.array_sort(F.collect_set("token")).alias("tokens")).where(F.size("tokens") > 1)
    return sorted(r.tokens for r in groups.collect())


def merged(tokens: str, groups: list[list[str]]) -> Column:
    """The tokens with those of each group replaced by its first.

    Any one of them stands for all: rules with any subset of a group have the same support
    and confidence, and mining would list every subset.
    """
    for_all = F.array(*[F.array(*map(F.lit, g)) for g in groups]) if groups else F.array().cast("array<array<string>>")
    one = lambda found, g: F.array_append(F.array_except(found, g), F.get(g, F.lit(0)))
    return F.aggregate(for_all, F.col(tokens), lambda found, g: F.when(F.arrays_overlap(found, g), one(found, g)).otherwise(found))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that imply a verdict, mined with FP-growth.

    labelled has tokens and verdict. A rule is kept if its tokens and verdict occur
    together in at least min_support of the rows, and at least min_confidence of the rows
    with its tokens have its verdict. Returns tokens, verdict, confidence and support.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    verdict = F.get("consequent", F.lit(0))
    return rules.where(verdict.startswith("verdict:")).select(
        F.col("antecedent").alias("tokens"),
        F.substring_index(verdict, ":", -1).alias("verdict"),
        "confidence",
        "support",
    )


def judged(rows: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds `mined`: the verdict of the most confident rule whose tokens a row all has, or the default.

    Rules are looked up in an inverted index: each is stored under one of its tokens.
    Rows are first cut to the tokens that rules use, and each distinct combination is
    judged once. Every such token lies in at least min_support of the labelled rows, so
    their number is bounded by tokens per row / min_support, whatever the input's size.
    """
    used = sorted(r.token for r in rules.select(F.explode("tokens").alias("token")).distinct().collect())
    used = F.array(*map(F.lit, used)) if used else F.array().cast("array<string>")
    rows = rows.withColumn("pattern", F.array_sort(F.array_intersect("tokens", used)))
    patterns = rows.select("pattern").distinct()
    index = rules.withColumnRenamed("tokens", "needs").withColumn("token", F.array_min("needs"))
    hits = patterns.withColumn("token", F.explode("pattern")).join(index, "token")
    hits = hits.where(F.size(F.array_except("needs", "pattern")) == 0)
    best = hits.groupBy("pattern").agg(
        F.max(F.struct("confidence", "support", F.size("needs").alias("length"), "verdict"))["verdict"].alias("mined")
    )
    return rows.join(best, "pattern", "left").withColumn("mined", F.coalesce("mined", F.lit(default))).drop("pattern")


def filter_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], scratch: Scratch, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """A verdict for each page's address: allow or block.

    The longest fixed rule that fits decides. The addresses these rules cover are the
    labels from which association rules are mined; those judge all other addresses.
    Returns the id, host, path, rule (the fixed rule, else null) and verdict.

    A null address, or one without ://, has an empty host and path; no rule fits it and
    it is allowed. Repeated rows each get a row. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    rows = rows.withColumns({"host": url_host("url"), "path": url_path("url")})
    fixed = {"rule": fitting_rule("host", "path", rules, 1), "fixed": fitting_rule("host", "path", rules, 0)}
    rows = scratch.store(rows.withColumns({**fixed, "tokens": url_tokens("host", "path", "url")}).drop("url"))
    labelled = rows.where("fixed is not null").select("tokens", F.col("fixed").alias("verdict"))
    rows = rows.withColumn("tokens", merged("tokens", companions(labelled, MIN_SUPPORT)))
    labelled = rows.where("fixed is not null").select("tokens", F.col("fixed").alias("verdict"))
    mined = scratch.store(mine_rules(labelled))
    return judged(rows, mined).select(id_col, "host", "path", "rule", F.coalesce("fixed", "mined").alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all pages under the site rules."""
    with Scratch(spark, "url_filter") as scratch:
        return scratch.store(filter_urls(read_table(spark, data_dir, "pages"), SITE_RULES, scratch), keep=True)
