"""Exact ranking and operating-point metrics over labelled scores.

Every curve metric starts from one count curve: rows grouped by distinct score
(positives and negatives per score), then running sums tp and fp in descending
score order. The running sums use quantile buckets (see `ordered`), so a group
that holds most rows is still spread over many tasks. Areas and operating
points are then ordinary grouped aggregates over the curve; several precision
floors are answered in the same aggregate, without joining the curve to a
table of floors.

All metrics take group columns, so many models, thresholds or sites are
evaluated in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.functions.decisions import default_decision, valid_score
from riskscreen.operators.ordered import block_cuts, descending_running_totals, with_cut_rank
from riskscreen.session import materialize

DEFAULT_BUCKETS = 32


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _ratio(num, den, when_zero) -> Column:
    """num / den as double, with a fixed value on a zero denominator."""
    return F.when(_d(den) == 0, F.lit(when_zero)).otherwise(_d(num) / _d(den))


def floor_suffix(floor: float) -> str:
    return str(int(round(100 * floor)))


def count_curve(
    labelled: DataFrame,
    group_cols: Sequence[str],
    score_col: str = "risk_score",
    label_col: str = "label",
    n_buckets: int = DEFAULT_BUCKETS,
    with_next: bool = False,
) -> DataFrame:
    """One row per group and distinct score: score, pos, neg, tp, fp, P, N.

    tp and fp count rows with score >= this score; P and N are the group's class
    totals. With `with_next`, also next_pos and next_neg of the next lower score.
    """
    keys = list(group_cols)
    scored = labelled.where(valid_score(score_col))
    points = scored.groupBy(*keys, F.col(score_col).alias("score")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) == 0).alias("neg"),
    )
    return curve_of_points(points, keys, n_buckets, with_next)


def curve_of_points(
    points: DataFrame, group_cols: Sequence[str], n_buckets: int = DEFAULT_BUCKETS, with_next: bool = False
) -> DataFrame:
    """The count curve of rows that already hold pos and neg per group and distinct score."""
    keys = list(group_cols)
    # The point counts feed the bucket cuts, the bucket offsets, the row sums and
    # the class totals; stored once, the labelled input is scanned and joined once.
    points = materialize(points)
    curve = descending_running_totals(
        points, keys, "score", ["pos", "neg"], ["tp", "fp"], n_buckets, next_cols=("pos", "neg") if with_next else ()
    )
    totals = points.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return curve.join(totals, keys)


def _precision() -> Column:
    return _d("tp") / (_d("tp") + _d("fp"))


def _recall() -> Column:
    return _ratio("tp", "P", 1.0)


def curve_points(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Threshold, precision, recall and flagged share at every distinct score."""
    return curve.select(
        *group_cols,
        F.col("score").alias("threshold"),
        _precision().alias("precision"),
        _recall().alias("recall"),
        ((_d("tp") + _d("fp")) / (_d("P") + _d("N"))).alias("flagged_share"),
    )


def pr_curve(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Precision and recall per distinct score plus the end point (recall 0, precision 1)."""
    keys = list(group_cols)
    points = curve_points(curve, keys).select(*keys, "threshold", "precision", "recall")
    ends = curve.select(*keys).distinct().select(
        *keys,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def roc_curve(curve_with_next: DataFrame, group_cols: Sequence[str], n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """False- and true-positive rates from the origin, without collinear points.

    A point is kept when it is the first or last, or when its step (pos, neg)
    from the previous point differs from the step (next_pos, next_neg) to the
    next one. Points are numbered by a second bucketed running count.
    """
    keys = list(group_cols)
    c = curve_with_next
    first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    last = F.col("next_pos").isNull()
    changes = (F.col("pos") != F.col("next_pos")) | (F.col("neg") != F.col("next_neg"))
    # the kept points feed the cuts, offsets and row numbers below; stored once, the curve is built once
    kept = materialize(c.where(first | last | changes).withColumn("_one", F.lit(1)))
    numbered = descending_running_totals(kept, keys, "score", ["_one"], ["point"], n_buckets)
    rows = numbered.select(
        *keys,
        F.col("point").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, _d("fp") / _d("N")).alias("fpr"),
        F.when(F.col("P") > 0, _d("tp") / _d("P")).alias("tpr"),
    )
    origin = kept.select(*keys, "P", "N").distinct().select(
        *keys,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(rows)


def _floor_best(f: float) -> Column:
    """Lowest score whose precision meets the floor, with its counts (null fields if none)."""
    return _lowest(_precision() >= F.lit(float(f)))


def _lowest(met: Column) -> Column:
    """The lowest score that meets a condition, with its counts. tp and fp only grow as the
    score falls, so plain maxima belong to that score, and Spark aggregates them by hashing."""
    return F.struct(
        F.min(F.when(met, F.col("score"))).alias("score"),
        F.max(F.when(met, F.col("tp"))).alias("tp"),
        F.max(F.when(met, F.col("fp"))).alias("fp"),
    )


def curve_summary(curve: DataFrame, group_cols: Sequence[str], floors: Sequence[float] = ()) -> DataFrame:
    """Per group: rows, positives, ROC AUC, average precision and one struct per floor.

    ROC AUC is sum(neg * (2 tp - pos)) / (2 P N), ties counting half; average
    precision is sum(pos * precision) / P. Counts are cast to double before any
    product. For each floor the struct holds threshold, precision, recall, the
    flagged share at that threshold and its tp/fp; without a qualifying score the
    threshold is 1.0 and the counts are those at score >= 1.0.
    """
    keys = list(group_cols)
    aggs = [
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum(_d("neg") * (2.0 * _d("tp") - _d("pos"))).alias("_auc_num"),
        F.sum(_d("pos") * _precision()).alias("_ap_num"),
        _lowest(F.col("score") >= F.lit(1.0)).alias("_at_one"),
    ]
    aggs += [_floor_best(f).alias(f"_best_{i}") for i, f in enumerate(floors)]
    s = curve.groupBy(*keys).agg(*aggs)
    n = _d("P") + _d("N")
    cols = [
        *keys,
        F.col("P").cast("long").alias("n_positive"),
        (F.col("P") + F.col("N")).cast("long").alias("n_rows"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc_num") / (2.0 * _d("P") * _d("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap_num") / _d("P")).otherwise(F.lit(0.0)).alias("average_precision"),
    ]
    for i, f in enumerate(floors):
        best = F.col(f"_best_{i}")
        found = best["score"].isNotNull()
        tp = F.when(found, best["tp"]).otherwise(F.coalesce(F.col("_at_one.tp"), F.lit(0)))
        fp = F.when(found, best["fp"]).otherwise(F.coalesce(F.col("_at_one.fp"), F.lit(0)))
        cols.append(
            F.struct(
                F.lit(float(f)).alias("precision_floor"),
                F.when(found, best["score"]).otherwise(F.lit(1.0)).alias("threshold"),
                F.when(found, _d(best["tp"]) / (_d(best["tp"]) + _d(best["fp"]))).otherwise(F.lit(1.0)).alias(
                    "precision"
                ),
                F.when(found, _ratio(best["tp"], "P", 1.0)).otherwise(F.lit(0.0)).alias("recall"),
                ((_d(tp) + _d(fp)) / n).alias("predicted_positive_rate"),
                tp.cast("long").alias("tp"),
                fp.cast("long").alias("fp"),
            ).alias(f"floor_{i}")
        )
    return s.select(*cols)


def floor_rows(summary: DataFrame, group_cols: Sequence[str], n_floors: int) -> DataFrame:
    """One row per group and floor from the per-floor structs of `curve_summary`."""
    keys = list(group_cols)
    stacked = summary.select(
        *keys, "n_rows", "n_positive", F.explode(F.array(*[F.col(f"floor_{i}") for i in range(n_floors)])).alias("_f")
    )
    return stacked.select(*keys, "n_rows", "n_positive", "_f.*")


def threshold_at_precision(curve: DataFrame, group_cols: Sequence[str], floor: float = 0.40) -> DataFrame:
    keys = list(group_cols)
    rows = floor_rows(curve_summary(curve, keys, [floor]), keys, 1)
    return rows.select(*keys, "precision_floor", "threshold", "recall", "precision")


def precision_floor_table(
    curve: DataFrame, group_cols: Sequence[str], floors: Sequence[float] = (0.30, 0.40, 0.50)
) -> DataFrame:
    keys = list(group_cols)
    rows = floor_rows(curve_summary(curve, keys, floors), keys, len(floors))
    return rows.select(*keys, "precision_floor", "threshold", "precision", "recall", "predicted_positive_rate")


def confusion_at_floor(curve: DataFrame, group_cols: Sequence[str], floors: Sequence[float] = (0.30, 0.40)) -> DataFrame:
    keys = list(group_cols)
    rows = floor_rows(curve_summary(curve, keys, floors), keys, len(floors))
    return rows.select(
        *keys,
        "precision_floor",
        "threshold",
        "tp",
        "fp",
        (F.col("n_positive") - F.col("tp")).alias("fn"),
        (F.col("n_rows") - F.col("n_positive") - F.col("fp")).alias("tn"),
    )


def confusion_counts(labelled: DataFrame, group_cols: Sequence[str], predicted: Column, label_col: str = "label"):
    """tp, fp, fn, tn and rows per group for a 0/1 prediction column."""
    y = F.col(label_col)
    return labelled.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((predicted == 1) & (y == 1)).alias("tp"),
        F.count_if((predicted == 1) & (y == 0)).alias("fp"),
        F.count_if((predicted == 0) & (y == 1)).alias("fn"),
        F.count_if((predicted == 0) & (y == 0)).alias("tn"),
    )


def rates_from_counts() -> list[Column]:
    """accuracy, precision, recall and f1 from tp/fp/fn/tn, 0 on a zero denominator."""
    precision = _ratio("tp", F.col("tp") + F.col("fp"), 0.0)
    recall = _ratio("tp", F.col("tp") + F.col("fn"), 0.0)
    return [
        _ratio(F.col("tp") + F.col("tn"), "n", 0.0).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall == 0, F.lit(0.0)).otherwise(2.0 * precision * recall / (precision + recall)).alias("f1"),
    ]


def classification_metrics(
    labelled: DataFrame, group_cols: Sequence[str], score_col: str = "risk_score", label_col: str = "label"
) -> DataFrame:
    """Accuracy, precision, recall and F1 at the default decision (score > 0.5)."""
    counts = confusion_counts(labelled, group_cols, default_decision(score_col), label_col)
    return counts.select(*group_cols, *rates_from_counts())


def confusion_matrix(
    labelled: DataFrame, group_cols: Sequence[str], score_col: str = "risk_score", label_col: str = "label"
) -> DataFrame:
    """Four (actual, predicted) cells per group at the default decision, empty cells as 0."""
    keys = list(group_cols)
    counts = confusion_counts(labelled, keys, default_decision(score_col), label_col)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
            for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return counts.select(*keys, F.explode(cells).alias("_c")).select(*keys, "_c.*")


def fixed_threshold_eval(
    labelled: DataFrame,
    group_cols: Sequence[str],
    threshold: Column,
    score_col: str = "risk_score",
    label_col: str = "label",
) -> DataFrame:
    """Share flagged, confusion counts and rates at a given threshold column."""
    flagged = (F.col(score_col) >= threshold).cast("int")
    counts = confusion_counts(labelled, group_cols, flagged, label_col)
    return counts.select(
        *group_cols,
        _ratio(F.col("tp") + F.col("fp"), "n", 0.0).alias("flagged_share"),
        "tp",
        "fp",
        "fn",
        "tn",
        *rates_from_counts(),
    )


def metrics_report(
    labelled: DataFrame,
    group_cols: Sequence[str],
    floors: Sequence[float] = (0.30, 0.40),
    score_col: str = "risk_score",
    label_col: str = "label",
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One wide row per group: default-decision rates, areas and four columns per floor."""
    keys = list(group_cols)
    rates = classification_metrics(labelled, keys, score_col, label_col)
    curve = count_curve(labelled, keys, score_col, label_col, n_buckets)
    summary = curve_summary(curve, keys, floors)
    per_floor = []
    for i, f in enumerate(floors):
        n = floor_suffix(f)
        s = F.col(f"floor_{i}")
        per_floor += [
            s["recall"].alias(f"recall_at_precision_{n}"),
            s["threshold"].alias(f"threshold_at_precision_{n}"),
            s["precision"].alias(f"precision_at_precision_{n}"),
            s["predicted_positive_rate"].alias(f"pred_pos_rate_at_precision_{n}"),
        ]
    wide = summary.select(*keys, "roc_auc", F.col("average_precision").alias("pr_auc"), *per_floor)
    return rates.join(wide, keys).select(*keys, "accuracy", "precision", "recall", "f1", *wide.columns[len(keys) :])


def roc_auc_binned(
    labelled: DataFrame,
    group_cols: Sequence[str],
    bins: int = 1000,
    score_col: str = "risk_score",
    label_col: str = "label",
) -> DataFrame:
    """Approximate ROC AUC from at most about 2 * bins score bins per group.

    Cuts are row-weighted approximate quantiles, so each open interval between
    cuts holds about 1/bins of the rows; rows exactly at a cut form their own bin.
    Pairs inside one bin count half, which bounds the error near 1/bins. A group
    with at most `bins` distinct scores keeps every score as its own bin, and is
    then exact.
    """
    keys = list(group_cols)
    scored = labelled.where(valid_score(score_col))
    distinct = scored.groupBy(*keys, score_col).agg(F.count(F.lit(1)).alias("_c"))
    n_distinct = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d"))
    fractions = [i / bins for i in range(1, bins)]
    n_cuts = bins - 1
    block = max(1, int(n_cuts**0.5))
    heads, blocks = block_cuts(F.percentile_approx(score_col, fractions, 10 * bins), n_cuts, block)
    cuts = scored.groupBy(*keys).agg(heads.alias("_heads"), blocks.alias("_blocks"))
    s = F.col(score_col)
    base = scored.join(n_distinct, keys).join(cuts, keys).select(*keys, score_col, label_col, "_d", "_heads", "_blocks")
    ranked = with_cut_rank(base, score_col, "_heads", "_blocks", n_cuts, block, "_at_most")
    ranked = with_cut_rank(ranked, score_col, "_heads", "_blocks", n_cuts, block, "_below", strict=True)
    # Cuts below the score plus cuts at or below it: even between cuts, odd at a cut.
    coarse = (F.col("_below") + F.col("_at_most")).cast("double")
    with_bins = ranked.select(*keys, F.col(label_col), F.when(F.col("_d") <= bins, s).otherwise(coarse).alias("_bin"))
    binned = with_bins.groupBy(*keys, "_bin").agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg")
    )
    w = Window.partitionBy(*keys).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = binned.select("*", F.sum("pos").over(w).alias("tp"))
    agg = cum.groupBy(*keys).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(_d("neg") * (2.0 * _d("tp") - _d("pos"))).alias("_num"),
    )
    return agg.select(
        *keys, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_num") / (2.0 * _d("P") * _d("N"))).alias("roc_auc_approx")
    )
