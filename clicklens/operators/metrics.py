"""Classifier metrics as aggregates over (label, score), per group.

Group keys default to (run_id, epoch, split).  Rows with a null score are left
out.  "Predicted positive" means score > 0.5 (a round half to even), except for
the threshold rates, which use score >= threshold.  Every ratio uses
``try_divide``, so an empty class gives null rather than an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.sequence import with_sequence

GROUP = ("run_id", "epoch", "split")
EPS = 1e-7
GRID_STEPS = 999
"""Thresholds i / 999 for i = 0..999."""

EXACT_BUCKETS = 4096
"""Score slices per group for the exact AUC's running sums."""

APPROX_BINS = 1 << 20
"""Score bins per group for the approximate AUC."""


def scored(df: DataFrame, score: str = "score") -> DataFrame:
    return df.filter(F.col(score).isNotNull())


def predicted(score: str = "score") -> Column:
    return (F.col(score) > 0.5).cast("int")


def _clipped(score: str) -> Column:
    return F.least(F.greatest(F.col(score), F.lit(EPS)), F.lit(1 - EPS))


def cross_entropy(label: str = "label", score: str = "score") -> Column:
    p = _clipped(score)
    y = F.col(label)
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def _auc_from_histogram(hist: DataFrame, group: Sequence[str], order: str, bucket: Column) -> DataFrame:
    """AUC from (group, order, pos, neg); equal ``order`` values count half."""
    run = with_sequence(hist, group, [order], bucket, cumsum={"_m_cneg": "_m_neg"})
    # as doubles: the number of pairs can exceed what a long holds
    credit = F.col("_m_pos").cast("double") * ((F.col("_m_cneg") - F.col("_m_neg")) + F.col("_m_neg") / 2.0)
    out = run.groupBy(*group).agg(
        F.sum("_m_pos").cast("long").alias("pos"),
        F.sum("_m_neg").cast("long").alias("neg"),
        F.sum(credit).alias("_m_credit"),
    )
    auc = F.try_divide(F.col("_m_credit"), F.col("pos").cast("double") * F.col("neg"))
    return out.select(*group, "pos", "neg", auc.alias("auc"))


def _pos_neg(label: str) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).cast("long").alias("_m_pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("_m_neg"),
    ]


def roc_auc(df: DataFrame, group: Sequence[str] = GROUP, label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC with ties counted half: (group..., pos, neg, auc).

    Rows collapse to one per (group, score) with a partial aggregate; the
    running count of negatives below each score runs within score slices of
    each group, so a large group is spread over many tasks.
    """
    group = list(group)
    hist = scored(df, score).groupBy(*group, score).agg(*_pos_neg(label))
    bucket = F.floor(F.col(score) * EXACT_BUCKETS).cast("long")
    return _auc_from_histogram(hist, group, score, bucket)


def approx_roc_auc(
    df: DataFrame, group: Sequence[str] = GROUP, label: str = "label", score: str = "score", bins: int = APPROX_BINS
) -> DataFrame:
    """ROC AUC from ``bins`` equal-width score bins; pairs in one bin count half.

    Work per group is bounded by the bin count, whatever the group size.  The
    error is at most half the share of positive-negative pairs sharing a bin.
    """
    group = list(group)
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins)).cast("long").alias("_m_bin")
    hist = scored(df, score).groupBy(*group, b).agg(*_pos_neg(label))
    res = _auc_from_histogram(hist, group, "_m_bin", F.floor(F.col("_m_bin") / 256).cast("long"))
    return res.select(*group, F.col("auc").alias("approx_auc"))


def grid_cell(score: str = "score") -> Column:
    """Largest i in 0..999 with i / 999 <= score, exact at the thresholds themselves."""
    s = F.col(score)
    c0 = F.floor(s * GRID_STEPS)
    c1 = F.when((c0 + 1) / F.lit(float(GRID_STEPS)) <= s, c0 + 1).when(c0 / F.lit(float(GRID_STEPS)) > s, c0 - 1).otherwise(c0)
    return F.least(F.greatest(c1, F.lit(0)), F.lit(GRID_STEPS)).cast("int")


def grid_auc(
    df: DataFrame,
    group: Sequence[str] = GROUP,
    label: str = "label",
    score: str = "score",
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Area under the ROC curve sampled at thresholds i / 999.

    Equals the sum over negatives of the positives in strictly higher
    threshold cells, over P x N; pairs in one cell earn nothing.  The
    histogram has at most 1,000 rows per group.  ``totals`` are counts or sums
    over the rows of a group, by name, that the same pass returns as well.
    """
    group, totals = list(group), dict(totals or {})
    hist = scored(df, score).groupBy(*group, grid_cell(score).alias("_m_c")).agg(
        *_pos_neg(label), *[total.alias(name) for name, total in totals.items()]
    )
    w = Window.partitionBy(*group).orderBy(F.col("_m_c").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = hist.withColumn("_m_ge", F.sum("_m_pos").over(w))
    out = run.groupBy(*group).agg(
        F.sum(F.col("_m_neg").cast("double") * (F.col("_m_ge") - F.col("_m_pos"))).alias("_m_credit"),
        F.sum("_m_pos").alias("_m_p"),
        F.sum("_m_neg").alias("_m_n"),
        *[F.sum(name).alias(name) for name in totals],
    )
    value = F.try_divide(F.col("_m_credit"), F.col("_m_p").cast("double") * F.col("_m_n"))
    return out.select(*group, value.alias("grid_auc"), *totals)


def threshold_rates(
    df: DataFrame, threshold: float = 0.5, group: Sequence[str] = GROUP, label: str = "label", score: str = "score"
) -> DataFrame:
    """TP / P and FP / N at score >= threshold; null when the class is absent."""
    y, s = F.col(label), F.col(score)
    hit = s >= threshold
    return scored(df, score).groupBy(*group).agg(
        F.try_divide(F.count_if((y == 1) & hit).cast("double"), F.count_if(y == 1).cast("double")).alias("tpr"),
        F.try_divide(F.count_if((y != 1) & hit).cast("double"), F.count_if(y != 1).cast("double")).alias("fpr"),
    )


def accuracy(df: DataFrame, group: Sequence[str] = GROUP, label: str = "label", score: str = "score") -> DataFrame:
    """Share of rows whose rounded score (above 0.5 gives 1) equals the label."""
    return scored(df, score).groupBy(*group).agg(
        F.avg((predicted(score) == F.col(label)).cast("double")).alias("accuracy")
    )


def _pr_counts(label: str, score: str) -> list[Column]:
    y, p = F.col(label), predicted(score)
    return [
        F.count_if((y == 1) & (p == 1)).alias("_m_tp"),
        F.count_if(p == 1).alias("_m_pp"),
        F.count_if(y == 1).alias("_m_p"),
    ]


def _precision() -> Column:
    return F.col("_m_tp") / (F.col("_m_pp") + EPS)


def _recall() -> Column:
    return F.col("_m_tp") / (F.col("_m_p") + EPS)


def precision_recall(df: DataFrame, group: Sequence[str] = GROUP, label: str = "label", score: str = "score") -> DataFrame:
    """TP / (predicted positives + 1e-7) and TP / (positives + 1e-7)."""
    agg = scored(df, score).groupBy(*group).agg(*_pr_counts(label, score))
    return agg.select(*group, _precision().alias("precision"), _recall().alias("recall"))


def f_beta(df: DataFrame, beta: float = 1.0, group: Sequence[str] = GROUP, label: str = "label", score: str = "score") -> DataFrame:
    """(1 + b^2) P R / (b^2 P + R + 1e-7); 0 for a group with no positive."""
    if beta < 0:
        raise ValueError("beta must not be negative")
    b2 = float(beta) ** 2
    agg = scored(df, score).groupBy(*group).agg(*_pr_counts(label, score))
    p, r = _precision(), _recall()
    value = F.when(F.col("_m_p") == 0, F.lit(0.0)).otherwise((1 + b2) * p * r / (b2 * p + r + EPS))
    return agg.select(*group, value.alias("f_beta"))


def log_loss(df: DataFrame, group: Sequence[str] = GROUP, label: str = "label", score: str = "score") -> DataFrame:
    """Mean cross-entropy with scores clipped to [1e-7, 1 - 1e-7]."""
    return scored(df, score).groupBy(*group).agg(F.avg(cross_entropy(label, score)).alias("log_loss"))


def match_weighted_loss(
    df: DataFrame, e1: float = 1.2, e2: float = 0.8, group: Sequence[str] = GROUP, label: str = "label", score: str = "score"
) -> DataFrame:
    """Mean cross-entropy x (1e-7 + e1) where the rounded score matches the label, else x (1e-7 + e2)."""
    match = predicted(score) == F.col(label)
    weight = F.when(match, F.lit(EPS + e1)).otherwise(F.lit(EPS + e2))
    return scored(df, score).groupBy(*group).agg(F.avg(cross_entropy(label, score) * weight).alias("weighted_loss"))


def class_report(df: DataFrame, group: Sequence[str] = GROUP, label: str = "label", score: str = "score") -> DataFrame:
    """Precision, recall, F1 and support of classes 0 and 1; zero denominators give 0."""
    y, p = F.col(label), predicted(score)
    agg = scored(df, score).groupBy(*group).agg(
        *[F.count_if((y == c) & (p == c)).alias(f"_m_hit{c}") for c in (0, 1)],
        *[F.count_if(p == c).alias(f"_m_pred{c}") for c in (0, 1)],
        *[F.count_if(y == c).alias(f"_m_sup{c}") for c in (0, 1)],
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    entries = []
    for c in (0, 1):
        prec = ratio(F.col(f"_m_hit{c}"), F.col(f"_m_pred{c}"))
        rec = ratio(F.col(f"_m_hit{c}"), F.col(f"_m_sup{c}"))
        entries.append(
            F.struct(
                F.lit(c).alias("class"),
                prec.alias("precision"),
                rec.alias("recall"),
                ratio(2 * prec * rec, prec + rec).alias("f1"),
                F.col(f"_m_sup{c}").cast("long").alias("support"),
            )
        )
    return agg.select(*group, F.inline(F.array(*entries)))


def running_mean(values: Column, keep: float = 0.8) -> Column:
    """Exponential running mean over an ordered array: first value, then keep x prev + (1 - keep) x new."""
    return F.aggregate(
        values,
        F.lit(None).cast("double"),
        lambda acc, x: F.when(acc.isNull(), x).otherwise(acc * keep + x * (1 - keep)),
    )


def with_running_auc(per_epoch: DataFrame, run: str = "run_id", epoch: str = "epoch", auc: str = "auc") -> DataFrame:
    """Attach running_auc over a run's epochs in order, skipping null AUCs.

    The input has one row per (run, epoch), a table bounded by the number of
    runs and epochs.
    """
    w = Window.partitionBy(run).orderBy(epoch).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = per_epoch.filter(F.col(auc).isNotNull())
    return rows.withColumn("running_auc", running_mean(F.collect_list(auc).over(w)))


def early_stopping(per_epoch: DataFrame, metric: str = "grid_auc", min_delta: float = 1e-4, run: str = "run_id", epoch: str = "epoch") -> DataFrame:
    """(run, stop_epoch, best_epoch, best_<metric>) for patience-0 early stopping.

    Training stops at the first epoch after the first whose metric beats the
    best earlier value by at most ``min_delta``, else at the last epoch; the
    best epoch is the earliest maximum up to the stop.
    """
    rows = per_epoch.filter(F.col(metric).isNotNull())
    w = Window.partitionBy(run).orderBy(epoch)
    best_before = F.max(metric).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = rows.withColumn("_m_stop", best_before.isNotNull() & (F.col(metric) - best_before <= min_delta))
    stops = flagged.groupBy(run).agg(
        F.coalesce(F.min(F.when(F.col("_m_stop"), F.col(epoch))), F.max(epoch)).alias("stop_epoch")
    )
    upto = rows.join(stops, run).filter(F.col(epoch) <= F.col("stop_epoch"))
    best = upto.groupBy(run, "stop_epoch").agg(
        F.max_by(F.col(epoch), F.struct(F.col(metric), -F.col(epoch))).alias("best_epoch"),
        F.max(metric).alias(f"best_{metric}"),
    )
    return best.select(run, F.col("stop_epoch").cast("int"), F.col("best_epoch").cast("int"), f"best_{metric}")


def leaderboard(per_epoch: DataFrame, run: str = "run_id", epoch: str = "epoch", auc: str = "auc") -> DataFrame:
    """Best AUC per run, its earliest epoch, and rank = 1 + runs with a higher best.

    The ranking window runs over one row per run.
    """
    rows = per_epoch.filter(F.col(auc).isNotNull())
    best = rows.groupBy(run).agg(
        F.max_by(F.col(epoch), F.struct(F.col(auc), -F.col(epoch))).cast("int").alias("best_epoch"),
        F.max(auc).alias("best_auc"),
    )
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("best_auc").desc())
    return best.select(run, "best_epoch", "best_auc", F.rank().over(w).cast("int").alias("rank"))
