"""Work that is shared between features: one shuffle for all keys of an ip, and none to cut clicks into batches."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from clicklens.operators.groups import GroupFeature, add_features_by_key, add_group_features
from clicklens.operators.sequence import PART_ROWS_CONF
from clicklens.operators.splits import add_batch_id
from clicklens.plans.features import (
    BEHAVIOUR_GROUPS,
    HOURLY_NUNIQUES,
    SIZE_KEYS,
    behaviour_group_features,
    group_log_size,
    hourly_nunique_features,
)
from clicklens.schema import CLICK_COLUMNS

SIZES = [GroupFeature(k, None, "size") for k in SIZE_KEYS]


@pytest.fixture
def clicks(spark):
    """Made-up clicks of 40 ips, one of which has half of them; some channels and os versions are null."""
    i = F.col("id")
    return spark.range(2000).select(
        i.alias("click_seq"),
        i.alias("_tie"),
        i.alias("id"),
        F.lit("train").alias("split"),
        F.when(i % 2 == 0, 1).otherwise(i % 40).alias("ip"),
        *[F.when(i % 11 != k, (i * 7 + k) % (k + 3)).cast("int").alias(c) for k, c in enumerate(["os", "channel"])],
        (i % 5).cast("int").alias("app"),
        (i % 3).cast("int").alias("device"),
        F.timestamp_seconds(i * 400).alias("click_time"),
        (i % 24).cast("int").alias("hour"),
        (i % 4).cast("int").alias("day"),
        (i % 7).cast("int").alias("wday"),
        F.lit(0).alias("is_attributed"),
    )


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("specs", [BEHAVIOUR_GROUPS, HOURLY_NUNIQUES, SIZES], ids=["behaviour", "hourly", "sizes"])
@pytest.mark.parametrize("part_rows", ["100000", "500"])
def test_features_by_key_equal_joined_ones(spark, clicks, specs, part_rows):
    names = ["click_seq", *[s.out for s in specs]]
    want = add_group_features(clicks, specs).select(*names)
    spark.conf.set(PART_ROWS_CONF, part_rows)
    try:
        found = add_features_by_key(clicks, specs).select(*names)
        assert found.count() == 2000 and set(found.collect()) == set(want.collect())
    finally:
        spark.conf.unset(PART_ROWS_CONF)


@pytest.mark.parametrize("query", [behaviour_group_features, hourly_nunique_features, group_log_size])
def test_click_features_shuffle_clicks_once(spark, clicks, tmp_path, query):
    rows = clicks.withColumn("attributed_time", F.col("click_time")).select(*CLICK_COLUMNS)
    rows.write.parquet(f"{tmp_path}/click_log.parquet")
    assert shuffles(query(spark, str(tmp_path))) == 1


def test_batches_are_cut_without_a_shuffle(clicks):
    batched = add_batch_id(clicks.where("click_seq % 3 > 0"), 100)
    assert shuffles(batched) == 0
    ids = sorted((r.click_seq, r.batch_id) for r in batched.collect())
    assert [b for _, b in ids] == [k // 100 for k in range(len(ids))]
