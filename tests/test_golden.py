"""Hand-checked values on small click and score tables built here.

The rows are made up for the tests: a few clicks with ties, gaps over a day,
single-click keys and unsigned-limit ids, and six scores including p = 0.5.
"""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from clicklens.operators import metrics as M
from clicklens.operators.sequence import HOUR_US
from clicklens.operators.windows import (
    add_key_sequence,
    add_next_click_gap,
    add_rolling_apply,
    add_rolling_nunique,
)

CLICK_SCHEMA = "click_seq long, ip long, app int, device int, os int, channel int, click_time timestamp, is_attributed int"


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


GOLDEN = [
    (0, 1, 10, 1, 5, 100, ts("2017-11-07 04:00:00"), 0),
    (1, 1, 10, 1, 5, 101, ts("2017-11-07 04:00:00"), 0),
    (2, 1, 10, 1, 5, 100, ts("2017-11-07 04:30:00"), 0),
    (3, 1, 10, 1, 5, 102, ts("2017-11-07 05:00:00"), 1),
    (4, 1, 11, 2, 6, 100, ts("2017-11-07 06:00:00"), 0),
    (5, 2, 10, 1, 5, 100, ts("2017-11-07 06:00:07"), 0),
    (6, 2, 10, 1, 5, 100, ts("2017-11-07 06:00:14"), 0),
    (7, 1, 10, 1, 5, 101, ts("2017-11-08 06:00:00"), 1),
]


@pytest.fixture(scope="module")
def clicks(spark):
    return spark.createDataFrame(GOLDEN, CLICK_SCHEMA)


def by_id(df, *cols):
    return {r["click_seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_order_size_and_gaps(clicks):
    res = add_key_sequence(
        clicks, ["ip", "app"], order_name="o", future_name="f", size_name="n", next_gap_name="nx", prev_gap_name="pv"
    )
    got = by_id(res, "n", "o", "f", "nx", "pv")
    want = {
        0: (5, 0, 4, 0.0, None),
        1: (5, 1, 3, 1800.0, 0.0),
        2: (5, 2, 2, 1800.0, 1800.0),
        3: (5, 3, 1, 90000.0, 1800.0),
        4: (1, 0, 0, None, None),
        5: (2, 0, 1, 7.0, None),
        6: (2, 1, 0, None, 7.0),
        7: (5, 4, 0, None, 90000.0),
    }
    assert got == want


def test_next_gap_log_fill_and_wrap(clicks):
    res = add_next_click_gap(clicks, ["ip", "app"], "g")
    got = by_id(res, "g")
    assert got[4][0] == pytest.approx(math.log1p(3e10))
    assert got[4][0] == pytest.approx(24.124463, abs=1e-6)
    wrapped = by_id(add_next_click_gap(clicks, ["ip", "app"], "w", wrap_days=True), "w")
    assert wrapped[3][0] == pytest.approx(math.log1p(3600))
    truncated = by_id(add_next_click_gap(clicks, ["ip", "app"], "t", truncate=True), "t")
    assert truncated[4][0] == 24


def test_rolling_hour_counts_ties_and_excludes_hour_old(clicks):
    got = by_id(add_rolling_nunique(clicks, ["ip", "app"], "channel", HOUR_US, "r"), "r")
    # Rows 0 and 1 share a time, so each sees both channels; row 3 does not see rows exactly an hour old.
    assert got == {0: (2,), 1: (2,), 2: (2,), 3: (2,), 4: (1,), 5: (1,), 6: (1,), 7: (1,)}


def test_rolling_apply_matches_rolling_count(clicks):
    counted = by_id(add_rolling_nunique(clicks, ["ip", "app"], "channel", HOUR_US, "r"), "r")
    applied = by_id(
        add_rolling_apply(clicks, ["ip", "app"], "channel", HOUR_US, lambda xs: F.size(F.array_distinct(xs)), "r"), "r"
    )
    assert {k: (int(v[0]),) for k, v in applied.items()} == counted


def test_unsigned_limits_and_single_row_groups(spark):
    rows = [(1, 4294967295, 65535, 1, 1, 65535, ts("2026-05-31 23:59:59"), 0)]
    df = spark.createDataFrame(rows, CLICK_SCHEMA)
    res = add_key_sequence(df, ["ip", "app"], order_name="o", size_name="n", next_gap_name="g")
    r = res.first()
    assert (r["o"], r["n"], r["g"]) == (0, 1, None)
    assert add_rolling_nunique(df, ["ip"], "channel", HOUR_US, "c").first()["c"] == 1


SCORES = [(1, 0.9), (1, 0.5), (1, 0.3), (0, 0.7), (0, 0.3), (0, 0.1)]


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame([("r", 1, "valid", y, p) for y, p in SCORES], "run_id string, epoch int, split string, label int, score double")


def one(df, col):
    return df.first()[col]


def test_golden_scores(scores):
    assert one(M.roc_auc(scores), "auc") == pytest.approx(0.722222, abs=1e-6)
    assert one(M.grid_auc(scores), "grid_auc") == pytest.approx(0.666667, abs=1e-6)
    rates = M.threshold_rates(scores).first()
    assert (rates["tpr"], rates["fpr"]) == (pytest.approx(2 / 3), pytest.approx(1 / 3))
    assert one(M.accuracy(scores), "accuracy") == pytest.approx(0.5)
    pr = M.precision_recall(scores).first()
    assert pr["precision"] == pytest.approx(0.5, abs=1e-6)
    assert pr["recall"] == pytest.approx(1 / 3, abs=1e-6)
    assert one(M.f_beta(scores, beta=0.1), "f_beta") == pytest.approx(0.497537, abs=1e-6)
    assert one(M.log_loss(scores), "log_loss") == pytest.approx(0.611415, abs=1e-6)
    assert one(M.match_weighted_loss(scores), "weighted_loss") == pytest.approx(0.526958, abs=1e-6)


def test_metric_edges(spark):
    one_class = spark.createDataFrame(
        [("r", 1, "valid", 0, 0.2), ("r", 1, "valid", 0, None)], "run_id string, epoch int, split string, label int, score double"
    )
    assert M.roc_auc(one_class).first()["auc"] is None
    assert M.grid_auc(one_class).first()["grid_auc"] is None
    assert M.threshold_rates(one_class).first()["tpr"] is None
    assert M.f_beta(one_class).first()["f_beta"] == 0.0
    report = {r["class"]: r for r in M.class_report(one_class).collect()}
    assert set(report) == {0, 1} and report[1]["support"] == 0 and report[1]["f1"] == 0.0
    with pytest.raises(ValueError):
        M.f_beta(one_class, beta=-1)


def test_running_mean_and_early_stopping(spark):
    per_epoch = spark.createDataFrame(
        [("a", 1, 0.60), ("a", 2, 0.70), ("a", 3, 0.70005), ("a", 4, 0.9), ("b", 1, None), ("b", 2, 0.5)],
        "run_id string, epoch int, grid_auc double",
    )
    stops = {r["run_id"]: (r["stop_epoch"], r["best_epoch"]) for r in M.early_stopping(per_epoch).collect()}
    assert stops == {"a": (3, 3), "b": (2, 2)}
    run = M.with_running_auc(per_epoch.withColumnRenamed("grid_auc", "auc")).filter("run_id = 'a'").orderBy("epoch")
    values = [r["running_auc"] for r in run.collect()]
    assert values[0] == pytest.approx(0.6)
    assert values[1] == pytest.approx(0.8 * 0.6 + 0.2 * 0.7)
