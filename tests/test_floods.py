"""Flood alerts: equal to the reference SQL for any cut, order and restart of the arriving files."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from clicklens.schema import CLICK_LOG_SCHEMA
from clicklens.streaming import floods
from tests.conftest import same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("min_clicks", [2, 20])
def test_alerts_equal_sql(spark, data_root, folder, min_clicks):
    sql = floods.CLICK_FLOOD_ALERTS_SQL.replace("n >= 100", f"n >= {min_clicks}")
    data_dir = f"{data_root}/{folder}"
    same, difference = same_rows(floods.click_flood_alerts(spark, data_dir, min_clicks), sql, data_dir)
    assert same, difference


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (3, 0, 4, 2, 1)])
def test_cut_order_and_restart_change_nothing(spark, data_root, tmp_path, order):
    table = pq.read_table(f"{data_root}/sf0.001/click_log.parquet")
    step = table.num_rows // 5 + 1
    os.mkdir(f"{tmp_path}/source")
    for parts in (order[:3], order[3:]):  # the second round is a restart
        for part in parts:
            pq.write_table(table.slice(part * step, step), f"{tmp_path}/source/{len(os.listdir(f'{tmp_path}/source'))}.parquet")
        watch = floods.run_flood_watch(spark, f"{tmp_path}/source", f"{tmp_path}/out", 2, files_per_trigger=1)
    alerts = watch.latest_alerts().where("alert_time IS NOT NULL")
    assert alerts.count() > 5 and len(os.listdir(f"{tmp_path}/out/alerts")) == 5
    sql = floods.CLICK_FLOOD_ALERTS_SQL.replace("n >= 100", "n >= 2")
    same, difference = same_rows(alerts, sql, f"{data_root}/sf0.001")
    assert same, difference


def test_late_clicks_correct_alerts(spark, tmp_path):
    at = lambda minutes: datetime(2026, 5, 12, 4, tzinfo=timezone.utc) + timedelta(minutes=minutes)
    click = lambda seq, ip, minutes, installed=None: (seq, ip, 1, 1, 1, 1, at(minutes), installed and at(installed), int(installed is not None))
    # made-up arrivals: alert, an earlier one through a late click, one more click at the alert, withdrawal
    arrivals = [
        [click(1, 7, 50), click(2, 7, 70), click(3, 7, 80), click(4, 8, 80)],
        [click(5, 7, 75), click(5, 7, 75), click(4, 8, 80)],
        [click(6, 7, 20), click(6, 7, 20)],
        [click(7, 7, 5, 30), click(8, 8, 80), click(9, 8, 85, 90), click(10, 8, 500)],
    ]
    found = []
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, CLICK_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        watch = floods.run_flood_watch(spark, f"{tmp_path}/source", f"{tmp_path}/out", min_clicks=3)
        latest = watch.latest_alerts().selectExpr("ip", "unix_seconds(alert_time) AS t", "clicks").collect()
        found.append({row.ip: row.t and ((row.t - at(0).timestamp()) / 60, row.clicks) for row in latest})
    assert found == [{7: (80, 3)}, {7: (75, 3)}, {7: (70, 3)}, {7: None, 8: (85, 3)}]
