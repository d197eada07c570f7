"""Properties checked against brute force on the smallest data folder."""

import math
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from clicklens.plans import data_prep, evaluation, features
from clicklens.operators.splits import add_position
from clicklens.operators.windows import add_key_sequence
from clicklens.sources.clicks import load_valid_clicks


def test_order_plus_future_plus_one_is_size(spark, small_dir):
    df = load_valid_clicks(spark, small_dir)
    res = add_key_sequence(df, ["ip", "device", "os"], order_name="o", future_name="f", size_name="n")
    assert res.filter(F.col("o") + F.col("f") + 1 != F.col("n")).count() == 0
    assert res.count() == df.count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    df = load_valid_clicks(spark, small_dir)
    a = add_key_sequence(df, ["ip", "app"], order_name="o")
    b = add_key_sequence(df.repartition(13), ["ip", "app"], order_name="o")
    assert a.select("click_seq", "o").exceptAll(b.select("click_seq", "o")).count() == 0


def test_position_is_a_dense_rank(spark, small_dir):
    df = load_valid_clicks(spark, small_dir)
    ranked = add_position(df, bucket=64).select("click_seq", "position").collect()
    seqs = sorted(r["click_seq"] for r in ranked)
    assert {r["click_seq"]: r["position"] for r in ranked} == {s: i for i, s in enumerate(seqs)}


def test_random_split_is_repeatable_and_near_ratio(spark, small_dir):
    a = data_prep.random_split(spark, small_dir)
    b = data_prep.random_split(spark, small_dir).repartition(7)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    valid = a.filter("split = 'valid'").count()
    assert abs(valid - 0.1 * n) <= max(10, 0.01 * n)


def test_stratified_split_takes_exact_share_per_label(spark, small_dir):
    res = data_prep.stratified_split(spark, small_dir)
    for row in res.groupBy("is_attributed").agg(F.count("*").alias("c"), F.count_if(F.col("split") == "valid").alias("v")).collect():
        assert row["v"] == math.ceil(0.1 * row["c"] - 1e-9)


def test_approximate_distinct_within_bounds(spark, small_dir):
    approx = {r["ip"]: r["approx_channels"] for r in features.approx_ip_channel_nunique(spark, small_dir).collect()}
    exact = defaultdict(set)
    for r in load_valid_clicks(spark, small_dir).select("ip", "channel").collect():
        exact[r["ip"]].add(r["channel"])
    for ip, vals in exact.items():
        k = len(vals)
        if k < 10:
            assert approx[ip] == k
        else:
            assert abs(approx[ip] - k) <= 0.05 * k


def test_approximate_auc_close_to_exact(spark, small_dir):
    exact = {(r["run_id"], r["epoch"], r["split"]): r["auc"] for r in evaluation.roc_auc(spark, small_dir).collect()}
    approx = {(r["run_id"], r["epoch"], r["split"]): r["approx_auc"] for r in evaluation.approx_roc_auc(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for key, value in exact.items():
        if value is None:
            assert approx[key] is None
        else:
            assert abs(approx[key] - value) <= 0.005


def test_grid_auc_never_exceeds_exact(spark, small_dir):
    exact = {(r["run_id"], r["epoch"], r["split"]): r["auc"] for r in evaluation.roc_auc(spark, small_dir).collect()}
    grid = {(r["run_id"], r["epoch"], r["split"]): r["grid_auc"] for r in evaluation.grid_auc(spark, small_dir).collect()}
    for key, value in grid.items():
        if value is not None:
            assert value <= exact[key] + 1e-9


def test_leaderboard_and_running_auc_follow_brute_force(spark, small_dir):
    per = defaultdict(dict)
    for r in evaluation.roc_auc(spark, small_dir).filter("split = 'valid'").collect():
        if r["auc"] is not None:
            per[r["run_id"]][r["epoch"]] = r["auc"]
    board = {r["run_id"]: r for r in evaluation.run_leaderboard(spark, small_dir).collect()}
    bests = {run: max(e.values()) for run, e in per.items()}
    for run, epochs in per.items():
        best = bests[run]
        assert board[run]["best_auc"] == pytest.approx(best)
        assert board[run]["best_epoch"] == min(e for e, v in epochs.items() if v == best)
        assert board[run]["rank"] == 1 + sum(1 for b in bests.values() if b > best)
    running = {(r["run_id"], r["epoch"]): r["running_auc"] for r in evaluation.running_auc(spark, small_dir).collect()}
    for run, epochs in per.items():
        mean = None
        for e in sorted(epochs):
            mean = epochs[e] if mean is None else 0.8 * mean + 0.2 * epochs[e]
            assert running[(run, e)] == pytest.approx(mean)


def test_rolling_spans_share_one_sweep_and_match_brute_force(spark):
    # Made-up clicks: ties in time, a null value, a value recurring exactly one span
    # later, and a second key that goes quiet for longer than every span.
    from datetime import datetime, timedelta, timezone

    from clicklens.operators.windows import rolling_nunique_spans

    t0 = datetime(2026, 5, 12, tzinfo=timezone.utc)
    rows = [
        (1, 7, 10, 0), (2, 7, 11, 0), (3, 7, 10, 60), (4, 7, None, 60), (5, 7, 12, 600),
        (6, 7, 10, 660), (7, 7, 13, 3600), (8, 7, 11, 3660), (9, 8, 20, 0), (10, 8, 21, 7200),
        (11, 8, 20, 7260), (12, 7, 10, 7200),
    ]
    df = spark.createDataFrame(
        [(i, ip, ch, t0 + timedelta(seconds=s)) for i, ip, ch, s in rows],
        "click_seq long, ip long, channel int, click_time timestamp",
    )
    spans = {"s60": 60, "s600": 600, "s3600": 3600}
    got = {r.click_seq: (r.s60, r.s600, r.s3600) for r in rolling_nunique_spans(
        df, ["ip"], "channel", {k: v * 1_000_000 for k, v in spans.items()}
    ).collect()}
    for i, ip, _, s in rows:
        want = tuple(
            len({c for _, ip2, c, s2 in rows if ip2 == ip and c is not None and s - span < s2 <= s})
            for span in spans.values()
        )
        assert got[i] == want, (i, got[i], want)
