"""Exact ranking metrics of a scored set, optionally per group.

Scores are rounded to 6 decimals before ranking, so the table of distinct
scores per group has at most 1,000,001 rows whatever the data volume. Curve
metrics (average precision, ROC-AUC) need only running sums over that table.

Top-k metrics need the rows among the first k in the order (score
descending, id ascending). Sorting every row would shuffle the whole scored
set, so only the boundary is resolved:

1. the running sums over distinct scores give, for each cut k, the boundary
   score: all rows of higher scores are in, all of lower scores out;
2. rows of the boundary score are range-partitioned by id and counted per
   range, which gives the one range the k-th row falls in;
3. only that range's rows are numbered in id order.

A score shared by a large share of the rows is thereby spread over many
tasks, and no step holds more than one range of ids in a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revrisk.sources.sinks import stored_copy

SCORE_DECIMALS = 6


def rounded_score(c: Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Round half-up in decimal arithmetic, then back to double."""
    return F.round(c.cast("decimal(38,18)"), decimals).cast("double")


def score_table(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per group and distinct score: rows, positives and running totals from
    the top score down, plus the group totals."""
    t = scored.groupBy(*by, score).agg(
        F.count(F.lit(1)).alias("n_s"), F.coalesce(F.sum(F.col(label).cast("bigint")), F.lit(0)).alias("pos_s")
    )
    upto = Window.partitionBy(*by).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    return t.select(
        "*",
        F.sum("n_s").over(upto).alias("cum_n"),
        F.sum("pos_s").over(upto).alias("cum_pos"),
        F.sum("n_s").over(whole).alias("group_n"),
        F.sum("pos_s").over(whole).alias("group_pos"),
    )


def curve_metrics(scored: DataFrame, by: Sequence[str] = (), score: str = "score", label: str = "label") -> DataFrame:
    """``n, n_pos, pr_auc, roc_auc`` per group.

    pr_auc is average precision: the sum over distinct scores of the recall
    step times the precision at that score. roc_auc counts a tie as one half;
    null when a class is empty.
    """
    t = score_table(scored, by, score, label)
    neg_total = F.col("group_n") - F.col("group_pos")
    neg_s = F.col("n_s") - F.col("pos_s")
    neg_lower = neg_total - (F.col("cum_n") - F.col("cum_pos"))
    pr_term = (F.col("pos_s") / F.col("group_pos")) * (F.col("cum_pos") / F.col("cum_n"))
    roc_term = F.col("pos_s").cast("double") * (neg_lower.cast("double") + 0.5 * neg_s.cast("double"))
    agg = t.groupBy(*by).agg(
        F.coalesce(F.sum("n_s"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum("pos_s"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.sum(F.when(F.col("group_pos") > 0, pr_term)).alias("pr_sum"),
        F.sum(roc_term).alias("roc_sum"),
    )
    n_neg = F.col("n") - F.col("n_pos")
    return agg.select(
        *by,
        "n",
        "n_pos",
        F.when(F.col("n_pos") > 0, F.col("pr_sum")).alias("pr_auc"),
        F.when((F.col("n_pos") > 0) & (n_neg > 0), F.col("roc_sum") / (F.col("n_pos").cast("double") * n_neg)).alias("roc_auc"),
    )


def k_for_fraction(fraction: float | Decimal, n: Column) -> Column:
    """``ceil(fraction * n)`` in exact decimal arithmetic, at most ``n``."""
    frac = F.lit(str(Decimal(str(fraction)))).cast("decimal(20,10)")
    k = F.ceil(frac * n.cast("decimal(20,0)")).cast("bigint")
    return F.least(k, n.cast("bigint"))


def _group_key(by: Sequence[str]) -> Column:
    # One non-null join key for any number of group columns; a struct with
    # null fields still matches itself.
    return F.struct(*[F.col(c) for c in by]) if by else F.lit(0)


def top_hits(
    scored: DataFrame,
    cuts: Sequence[tuple[int, Column]],
    indicators: Sequence[str],
    by: Sequence[str] = (),
    score: str = "score",
    tiebreak: str = "order_id",
    store: bool = True,
) -> DataFrame:
    """Per group and cut: ``k`` and, per indicator column, how many of the
    group's first k rows (score descending, ``tiebreak`` ascending with
    nulls first) have it equal to 1.

    ``cuts`` pairs a cut id with its k as an expression of ``group_n``, the
    group's row count. Returns ``by..., cut, k, group_n, <indicator>_hits,
    <indicator>_all``.

    The narrow rows (keys, score, id, flags) are read by several branches;
    with ``store`` they are written once rather than recomputed from the
    scored set's whole plan in each.
    """
    flags = {c: F.when(F.col(c) == 1, 1).otherwise(0) for c in indicators}
    rows = scored.select(*by, score, tiebreak, *[flags[c].alias(c) for c in indicators]).withColumn("_g", _group_key(by))
    if store:
        rows = stored_copy(rows.sparkSession, rows, "ranked-rows")

    per_score = rows.groupBy("_g", score).agg(F.count(F.lit(1)).alias("n_s"), *[F.sum(c).alias(f"_s_{c}") for c in indicators])
    higher = Window.partitionBy("_g").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_g")
    per_score = per_score.select(
        "_g",
        score,
        "n_s",
        F.coalesce(F.sum("n_s").over(higher), F.lit(0)).alias("_before"),
        F.sum("n_s").over(whole).alias("group_n"),
        *[F.coalesce(F.sum(f"_s_{c}").over(higher), F.lit(0)).alias(f"_acc_{c}") for c in indicators],
        *[F.sum(f"_s_{c}").over(whole).alias(f"{c}_all") for c in indicators],
    )
    cut_array = F.array(*[F.struct(F.lit(i).alias("cut"), k.cast("bigint").alias("k")) for i, k in cuts])

    # Every cut of every group, with its k and the group totals. Without
    # groups the whole set is one group, present even when empty.
    if by:
        groups = per_score.groupBy("_g").agg(F.first("group_n").alias("group_n"), *[F.first(f"{c}_all").alias(f"{c}_all") for c in indicators])
    else:
        groups = rows.agg(
            F.count(F.lit(1)).alias("group_n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_all") for c in indicators]
        ).withColumn("_g", F.lit(0))
    all_cuts = groups.select("*", F.inline(cut_array))

    # The boundary score of each cut with k > 0: fewer than k rows above it,
    # at least k up to and including it.
    boundary = per_score.select(
        "*", F.inline(F.filter(cut_array, lambda x: (F.col("_before") < x["k"]) & (x["k"] <= F.col("_before") + F.col("n_s"))))
    ).select("_g", score, "cut", (F.col("k") - F.col("_before")).alias("_m"), *[f"_acc_{c}" for c in indicators])

    # Rows of each boundary score, once per cut that ends inside it, in ranges
    # of ids. They are written, so that every later read sees the same ranges.
    at_boundary = rows.join(boundary.select("_g", score, "cut"), ["_g", score]).drop(score)
    ranged = at_boundary.repartitionByRange("_g", "cut", F.col(tiebreak).asc_nulls_first()).withColumn("_range", F.spark_partition_id())
    ranged = stored_copy(rows.sparkSession, ranged, "boundary-rows")
    sizes = ranged.groupBy("_g", "cut", "_range").agg(F.count(F.lit(1)).alias("n_r"), *[F.sum(c).alias(f"_r_{c}") for c in indicators])
    earlier = Window.partitionBy("_g", "cut").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "_g",
        "cut",
        "_range",
        "n_r",
        F.coalesce(F.sum("n_r").over(earlier), F.lit(0)).alias("_skipped"),
        *[F.coalesce(F.sum(f"_r_{c}").over(earlier), F.lit(0)).alias(f"_e_{c}") for c in indicators],
    )
    holds_kth = (F.col("_skipped") < F.col("_m")) & (F.col("_m") <= F.col("_skipped") + F.col("n_r"))
    chosen = boundary.drop(score).join(sizes, ["_g", "cut"]).where(holds_kth).select(
        "_g",
        "cut",
        "_range",
        (F.col("_m") - F.col("_skipped")).alias("_m"),
        *[(F.col(f"_acc_{c}") + F.col(f"_e_{c}")).alias(f"_acc_{c}") for c in indicators],
    )

    # Number the rows of the one remaining range per cut in id order.
    last = ranged.join(chosen, ["_g", "cut", "_range"])
    in_id_order = Window.partitionBy("_g", "cut").orderBy(F.col(tiebreak).asc_nulls_first())
    last = last.withColumn("_rn", F.row_number().over(in_id_order))
    tail = last.groupBy("_g", "cut").agg(
        *[(F.first(f"_acc_{c}") + F.count_if((F.col("_rn") <= F.col("_m")) & (F.col(c) == 1))).alias(f"{c}_hits") for c in indicators]
    )
    out = all_cuts.join(tail, ["_g", "cut"], "left")
    return out.select(
        *[F.col("_g")[c].alias(c) for c in by],
        "cut",
        "k",
        "group_n",
        *[F.coalesce(F.col(f"{c}_hits"), F.lit(0)).cast("bigint").alias(f"{c}_hits") for c in indicators],
        *[F.col(f"{c}_all").cast("bigint").alias(f"{c}_all") for c in indicators],
    )


def top_k_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    fraction: float = 0.10,
    k: int | None = None,
    score: str = "score",
    label: str = "label",
    tiebreak: str = "order_id",
    store: bool = True,
) -> DataFrame:
    """``k, precision_at_k, recall_at_k`` per group. ``k`` is a count given
    directly, or ``ceil(fraction * n)`` of the group's rows."""
    n = F.col("group_n")
    kcol = F.least(F.lit(int(k)).cast("bigint"), n) if k is not None else k_for_fraction(fraction, n)
    hits = top_hits(scored, [(0, kcol)], [label], by, score, tiebreak, store)
    tp, pos = F.col(f"{label}_hits"), F.col(f"{label}_all")
    return hits.select(
        *by,
        "k",
        F.when(F.col("k") > 0, tp / F.col("k")).alias("precision_at_k"),
        F.when(pos > 0, tp / pos).alias("recall_at_k"),
    )


def ranking_report(scored: DataFrame, by: Sequence[str] = (), fraction: float = 0.10, score: str = "score", label: str = "label", tiebreak: str = "order_id", store: bool = True) -> DataFrame:
    """Curve and top-k metrics per group in one table; both read one copy of
    the narrow scored rows, written first unless ``store`` is off."""
    narrow = scored.select(*by, score, label, tiebreak)
    if store:
        narrow = stored_copy(scored.sparkSession, narrow, "report-rows")
    curves = curve_metrics(narrow, by, score, label)
    tops = top_k_metrics(narrow, by, fraction, None, score, label, tiebreak, store=False)
    if not by:
        # Both sides are single rows; attach with a constant key.
        curves = curves.withColumn("_one", F.lit(1))
        tops = tops.withColumn("_one", F.lit(1))
        return curves.join(tops, "_one").drop("_one")
    tops = tops.select(*[F.col(c).alias(f"_t_{c}") for c in by], "k", "precision_at_k", "recall_at_k")
    cond = [curves[c].eqNullSafe(tops[f"_t_{c}"]) for c in by]
    return curves.join(tops, cond, "inner").drop(*[f"_t_{c}" for c in by])


def calibration_bins(scored: DataFrame, bins: int = 10, score: str = "score", label: str = "label") -> DataFrame:
    """Count, mean score and observed rate in ``bins`` equal-width bins on
    [0, 1]; bin ``b`` holds [(b-1)/bins, b/bins) in exact decimal, the last
    also 1.0."""
    dec = F.col(score).cast("decimal(38,18)")
    b = (F.floor(dec * F.lit(bins)) + 1).cast("int")
    b = F.when(b > bins, F.lit(bins)).when(b < 1, F.lit(1)).otherwise(b)
    return (
        scored.withColumn("bin", b)
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg(F.col(score)).alias("mean_score"),
            F.avg(F.col(label).cast("double")).alias("observed_rate"),
        )
    )


def capture_by_decile(
    scored: DataFrame, indicator_cols: Sequence[str], deciles: int = 10, score: str = "score", tiebreak: str = "order_id"
) -> DataFrame:
    """For each top fraction d/deciles: k and, per indicator column, the
    share of all its positives found among the top k rows."""
    cuts = [(d, k_for_fraction(Decimal(d) / Decimal(deciles), F.col("group_n"))) for d in range(1, deciles + 1)]
    hits = top_hits(scored, cuts, indicator_cols, (), score, tiebreak)
    fields = [
        F.col("cut").cast("int").alias("decile"),
        (F.col("cut") / F.lit(deciles)).cast("double").alias("fraction"),
        "k",
    ]
    for c in indicator_cols:
        fields.append(F.when(F.col(f"{c}_all") > 0, F.col(f"{c}_hits") / F.col(f"{c}_all")).alias(c))
    return hits.select(*fields)


def best_threshold(scored: DataFrame, cost: float, benefit: float, score: str = "score", label: str = "label") -> DataFrame:
    """The distinct score maximising ``benefit * tp - cost * flagged`` when
    flagging every row at or above it; ties to the higher threshold."""
    if cost <= 0 or benefit <= 0:
        raise ValueError("cost and benefit must be above 0")
    t = score_table(scored, (), score, label)
    net = F.lit(float(benefit)) * F.col("cum_pos") - F.lit(float(cost)) * F.col("cum_n")
    best = t.select(
        F.col(score).alias("threshold"), F.col("cum_n").alias("flagged"), F.col("cum_pos").alias("true_positives"), net.alias("net_benefit")
    ).agg(F.max(F.struct("net_benefit", "threshold", "flagged", "true_positives")).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.threshold").alias("threshold"),
        F.col("b.flagged").cast("bigint").alias("flagged"),
        F.col("b.true_positives").cast("bigint").alias("true_positives"),
        F.col("b.net_benefit").alias("net_benefit"),
    )
