"""Mixing document sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscreen.llm.sampling import uniform
from riskscreen.llm.scratch import Scratch
from riskscreen.sources.tables import read_table

DIGIT = 4096  # places per step of the search for a source's last selected key
LOW, HIGH = -52.0, 18.0
WORD = "[^\\x20\\x09-\\x0D]+"
SYMBOLS = "!*%&$#|~^<>{}"


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def plain_weight(text: str) -> Column:
    """Quality weight in (0, 1]: near 1 for plain prose, low for text full of symbols."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.coalesce(1 / (1 + 10 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def place(id_col: str, weight: str | Column, seed: int) -> Column:
    """A row's place in its source's sampling order: its exponential key, mapped to 0 .. DIGIT**2 - 1.

    The key is -ln(u) / weight for a u in (0, 1) hashed from the id, so rows with a high
    weight tend to come first. Places follow its logarithm, which spreads rows of any weight
    over many places; LOW and HIGH are those of the least and greatest keys.
    """
    key = -F.log(uniform(id_col, seed)) / F.greatest(F.coalesce(F.nanvl(weight, F.lit(1.0)), F.lit(1.0)), F.lit(1e-6))
    at = F.floor((F.log(key) - LOW) / (HIGH - LOW) * DIGIT * DIGIT)
    return F.greatest(F.least(at, F.lit(DIGIT * DIGIT - 1)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Shares the sum of source_size among sources by weight, none above `most` times its own size.

    Sources take the weights in turn, by code point, null last. Filling by weight stops at
    a source's limit; in order of limit per weight, all sources up to a certain one are
    full and the rest share what is left by weight. The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sized = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    sized = sized.withColumn("limit", most * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum(F.col("source_size").cast("double")).over(Window.partitionBy())
    full = before + F.col("limit") / F.col("weight") * left <= total
    # the first source that isn't full has the true level; later ones count it as full, which lowers theirs
    first_level = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    sized = sized.withColumns({"full": full, "level": (total - before) / left})
    return sized.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(first_level * F.col("weight"))).select(
        "source", "source_size", "target"
    )


def mix_plan(rows: DataFrame, scratch: Scratch, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """What the mix takes of each source: one row per source.

    rows has doc_id, source, size and place. Every source gives `epochs` complete
    passes. What its target leaves after them is filled in sampling order, passing over
    rows that don't fit: each of `parts` takes the rows from place `start` up to `cut`
    that have at most `most` words. `picked` holds single rows that fit the remaining gap
    best. At the end the gap is smaller than every row left, or one more row has come
    nearer to the target than the gap was.

    Each cut is found in two steps over sums per range of places, so no task sorts or
    holds a source.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(scratch.store(sizes), weights, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("epochs", epochs.cast("int"))
    plan = scratch.store(plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    fills = plan.select(
        "source",
        "rest",
        F.lit(0).cast("bigint").alias("start"),
        F.array().cast("array<struct<start: bigint, cut: bigint, most: double>>").alias("parts"),
        F.array().cast("array<bigint>").alias("picked"),
    )
    unfilled = True
    while unfilled:
        fills = scratch.store(_with_best_fit(rows, _with_next_part(rows, fills, scratch)))
        unfilled = not fills.where("unfilled").isEmpty()
        fills = fills.drop("unfilled")
    fills = fills.select(F.col("source").alias("of"), "parts", "picked")
    plan = plan.join(fills, F.col("of").eqNullSafe(F.col("source")), "left")
    return scratch.store(
        plan.select(F.col("source").alias("plan_source"), "source_size", "target", "epochs", "parts", "picked"), keep=True
    )


def _drawn() -> Column:
    """Whether the partial pass takes a row that is joined with its source's parts and picked rows."""
    inside = lambda p: (F.col("place") >= p["start"]) & (F.col("place") < p["cut"]) & (F.col("size") <= p["most"])
    return F.exists("parts", inside) | F.coalesce(F.array_contains("picked", F.col("doc_id")), F.lit(False))


def _with_next_part(rows: DataFrame, fills: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds to each source the rows from `start` on that fit its rest, up to the first place that exceeds it.

    Rows larger than the rest are passed over. The next part starts behind the place that
    didn't fit.
    """

    def narrowed(found: DataFrame, digit: Column) -> DataFrame:
        """Adds the next digit of the cut and takes the rows before it off what is left."""
        inside = rows.withColumnRenamed("source", "of").join(found, F.col("of").eqNullSafe(F.col("source")))
        fits = (F.col("rest") > 0) & (F.col("size") <= F.col("rest")) & (F.col("place") >= F.col("start")) & ~_drawn()
        sums = inside.where(fits & digit.isNotNull()).groupBy("source", digit.alias("digit")).agg(F.sum("size").alias("words"))
        order = Window.partitionBy("source").orderBy("digit")
        sums = sums.withColumn("upto", F.sum("words").over(order)).withColumnRenamed("source", "of")
        sums = found.join(sums, F.col("of").eqNullSafe(F.col("source")), "left").groupBy(*found.columns)
        sums = sums.agg(
            F.coalesce(F.min(F.when(F.col("upto") > F.col("left"), F.col("digit"))), F.lit(DIGIT)).alias("digit"),
            F.coalesce(F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))), F.lit(0)).alias("taken"),
        )
        sums = sums.withColumns({"left": F.col("left") - F.col("taken"), "cut": F.col("cut") * DIGIT + F.col("digit")})
        return scratch.store(sums.select(*found.columns))

    found = fills.withColumns({"left": F.col("rest"), "cut": F.lit(0).cast("bigint")})
    found = narrowed(found, F.floor(F.col("place") / DIGIT))
    found = narrowed(found, F.when(F.floor(F.col("place") / DIGIT) == F.col("cut"), F.col("place") % DIGIT))
    part = F.struct("start", "cut", F.col("rest").alias("most"))
    return found.select(
        "source",
        F.col("left").alias("rest"),
        (F.col("cut") + 1).alias("start"),
        F.when(F.col("rest") > 0, F.array_append("parts", part)).otherwise(F.col("parts")).alias("parts"),
        "picked",
    )


def _with_best_fit(rows: DataFrame, fills: DataFrame) -> DataFrame:
    """Adds to each source's picked rows the largest that fits the rest.

    If none fits, the smallest row is added if it comes nearer to the target. unfilled
    tells whether more rows may fit.
    """
    inside = rows.withColumnRenamed("source", "of").join(fills, F.col("of").eqNullSafe(F.col("source")))
    free = inside.where(F.col("doc_id").isNotNull() & ~_drawn() & (F.abs(F.col("size") - F.col("rest")) < F.col("rest")))
    free = free.withColumn("off", F.when(F.col("size") <= F.col("rest"), F.col("rest") - F.col("size")).otherwise(F.col("size")))
    nearest = free.groupBy("source").agg(F.min("off").alias("least")).withColumnRenamed("source", "near")
    best = free.join(nearest, F.col("near").eqNullSafe(F.col("source")) & (F.col("off") == F.col("least")))
    best = best.groupBy(F.col("source").alias("near")).agg(F.min("doc_id").alias("best"), F.max("size").alias("words"))
    found = fills.join(best, F.col("near").eqNullSafe(F.col("source")), "left")
    rest = F.col("rest") - F.coalesce("words", F.lit(0))
    return found.select(
        "source",
        rest.alias("rest"),
        "start",
        "parts",
        F.when(F.col("best").isNull(), F.col("picked")).otherwise(F.array_append("picked", F.col("best"))).alias("picked"),
        ((rest >= 1) & (F.col("best").isNotNull() | (F.col("start") <= DIGIT * DIGIT))).alias("unfilled"),
    )


def copies() -> Column:
    """How often the mix takes a row that is joined with its source's plan."""
    return F.when(F.col("target") > 0, F.col("epochs") + _drawn().cast("int")).otherwise(0)


def mix_sources(docs: DataFrame, scratch: Scratch, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 29) -> DataFrame:
    """How often each document enters a mix in which sources have target weights.

    docs has doc_id, source, size (words) and weight (quality). Together the targets of
    all sources equal the sum of all sizes; no document is taken more than `most` times.
    Complete passes over a source come first; a last, partial pass draws documents by
    quality weight without replacement (Efraimidis and Spirakis), up to the target.
    The draw depends on doc_id and seed only, so reruns agree.

    Returns doc_id, size, source_size, target, copies and taken. Documents without a
    source form a source of their own, the last. Null sizes count as 0, null weights as
    1. Rows without doc_id share one place in the order.
    """
    rows = docs.select(
        "doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), place("doc_id", "weight", seed).alias("place")
    )
    rows = scratch.store(rows)
    plan = mix_plan(rows, scratch, weights, most)
    mixed = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn("copies", copies())
    return mixed.select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 1, 2, 3 in turn and give at most three passes."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "source", word_count("text").alias("size"), plain_weight("text").alias("weight"))
    with Scratch(spark, "source_mix") as scratch:
        return scratch.store(mix_sources(docs, scratch), keep=True)
