"""Fraud-screening reports: reference SQL at several thresholds and a hand-built drift case."""

from datetime import datetime, timezone

import pytest

from clicklens.plans import fraud
from clicklens.schema import CLICK_LOG_SCHEMA
from tests.conftest import same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("min_clicks", [1000, 50, 5])
def test_device_blacklist_matches_sql(spark, data_root, folder, min_clicks):
    data_dir = f"{data_root}/{folder}"
    sql = fraud.DEVICE_BLACKLIST_SQL.replace(">= 1000", f">= {min_clicks}")
    ok, msg = same_rows(fraud.device_blacklist(spark, data_dir, min_clicks), sql, data_dir)
    assert ok, msg


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("min_clicks", [1000, 20, 3])
def test_ip_blacklist_drift_matches_sql(spark, data_root, folder, min_clicks):
    data_dir = f"{data_root}/{folder}"
    sql = fraud.IP_BLACKLIST_DRIFT_SQL.replace(">= 1000", f">= {min_clicks}")
    ok, msg = same_rows(fraud.ip_blacklist_drift(spark, data_dir, min_clicks), sql, data_dir)
    assert ok, msg


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_install_delay_profile_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    ok, msg = same_rows(fraud.install_delay_profile(spark, data_dir), fraud.INSTALL_DELAY_PROFILE_SQL, data_dir)
    assert ok, msg


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("min_clicks", [100, 10, 1])
def test_channel_install_rate_matches_sql(spark, data_root, folder, min_clicks):
    data_dir = f"{data_root}/{folder}"
    sql = fraud.CHANNEL_INSTALL_RATE_SQL.replace(">= 100", f">= {min_clicks}")
    ok, msg = same_rows(fraud.channel_install_rate(spark, data_dir, min_clicks), sql, data_dir)
    assert ok, msg


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("thresholds", [[10, 100, 1000], [1, 3, 30]])
def test_blacklist_backtest_matches_sql(spark, data_root, folder, thresholds):
    data_dir = f"{data_root}/{folder}"
    sql = fraud.BLACKLIST_BACKTEST_SQL.replace("[10, 100, 1000]", str(thresholds))
    ok, msg = same_rows(fraud.blacklist_backtest(spark, data_dir, thresholds), sql, data_dir)
    assert ok, msg


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_channel_user_overlap_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    ok, msg = same_rows(fraud.channel_user_overlap(spark, data_dir), fraud.CHANNEL_USER_OVERLAP_SQL, data_dir)
    assert ok, msg


def _click(seq, ip, day, hour, label):
    t = datetime(2026, 5, day, hour, tzinfo=timezone.utc)
    return (seq, ip, 1, 1, 1, 1, t, t if label else None, label)


def test_blacklist_drift_by_hand(spark):
    # Made-up clicks.  Day 11: ip 1 listed (3 clicks, no install), ip 2 has an install.
    # Day 12: ip 1 silent (leaves), ip 2 listed (enters), ip 3 below the threshold.
    # Day 13 has no clicks, so day 14 is not compared with it; ip 4 listed on day 14 only.
    rows = [_click(i, 1, 11, 1 + i, 0) for i in range(3)]
    rows += [_click(10, 2, 11, 5, 1), _click(11, 2, 11, 6, 0)]
    rows += [_click(20 + i, 2, 12, 1 + i, 0) for i in range(4)]
    rows += [_click(30, 3, 12, 9, 0)]
    rows += [_click(40 + i, 4, 14, 1 + i, 0) for i in range(3)]
    clicks = spark.createDataFrame(rows, CLICK_LOG_SCHEMA)
    got = sorted(tuple(r) for r in fraud.blacklist_drift(clicks, min_clicks=3).collect())
    day12 = datetime(2026, 5, 12).date()
    assert got == [(day12, 1, "leave", 3, 0), (day12, 2, "enter", 2, 4)]


def test_install_delays_by_hand(spark):
    # Made-up installs: 30 s, 2 h, one with no time, one attributed before its click.
    base = datetime(2026, 5, 12, 10, tzinfo=timezone.utc)
    rows = [
        (1, 7, 3, 1, 1, 1, base, datetime(2026, 5, 12, 10, 0, 30, tzinfo=timezone.utc), 1),
        (2, 7, 3, 1, 1, 1, base, datetime(2026, 5, 12, 12, tzinfo=timezone.utc), 1),
        (3, 7, 3, 1, 1, 1, base, None, 1),
        (4, 7, 3, 1, 1, 1, base, datetime(2026, 5, 12, 9, tzinfo=timezone.utc), 1),
        (5, 7, 3, 1, 1, 1, base, None, 0),
    ]
    clicks = spark.createDataFrame(rows, CLICK_LOG_SCHEMA)
    (r,) = fraud.install_delays(clicks).collect()
    assert (r.app, r.installs, r.unknown_time, r.before_click) == (3, 4, 1, 1)
    assert (r.min_delay_s, r.max_delay_s, r.mean_delay_s) == (30, 7200, 3615.0)
    assert (r.under_1m, r.m1_to_10m, r.m10_to_1h, r.h1_to_6h, r.h6_to_24h, r.over_24h) == (1, 0, 0, 1, 0, 0)
