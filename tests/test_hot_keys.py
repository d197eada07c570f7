"""Long keys: the sequence jobs stay exact when keys are cut into parts by time.

By default no key of the small tables is long, so these tests lower the rows of a
part until most keys, or just some, are cut, and compare with the reference SQL.
"""

import pytest
from pyspark.sql import functions as F

from clicklens.operators.sequence import HOUR_US, PART, PART_ROWS_CONF, time_parts, with_time_sequence
from clicklens.operators.windows import add_rolling_nuniques, rolling_nunique_spans
from tests.conftest import same_rows


@pytest.fixture
def part_rows(spark, request):
    spark.conf.set(PART_ROWS_CONF, str(request.param))
    yield request.param
    spark.conf.unset(PART_ROWS_CONF)


@pytest.mark.parametrize("part_rows", [30], indirect=True)
def test_every_long_key_is_cut_evenly(spark, part_rows):
    # Made-up keys: 1 over 300 seconds, 2 short, 3 long within 20 seconds, 4 within one second.
    times = {1: range(300), 2: range(3), 3: [i % 20 for i in range(300)], 4: [7] * 50}
    df = spark.createDataFrame([(k, t * 1_000_000 + i) for k, ts in times.items() for i, t in enumerate(ts)], "k long, t long")
    parts = time_parts(df, ["k"], "t")
    counts = {(r.k, r[PART]): r["count"] for r in parts.numbered(df, "t").groupBy("k", PART).count().collect()}
    assert counts.pop((2, None)) == 3 and counts.pop((4, 1)) == 50
    assert {k for k, _ in counts} == {1, 3} and len(counts) == 20 and set(counts.values()) == {30}
    assert {r.k for r in parts.short(df).collect()} == {2}


@pytest.mark.parametrize("part_rows", [2, 150, 1_000_000], indirect=True, ids=["most-long", "one-long", "short"])
def test_time_sequence_outputs_match_brute_force(spark, part_rows):
    # Made-up events: key 1 dominates and repeats timestamps, some values are null,
    # and key 3 has a single row.
    import random

    rng = random.Random(11)
    data = []
    for i in range(400):
        k = 1 if i % 3 else rng.choice([2, 4])
        t = rng.randrange(0, 7200) * 1_000_000
        v = None if i % 17 == 0 else rng.randrange(-5, 6)
        data.append((i, k, t, v))
    data.append((400, 3, 5_000_000, 9))
    df = spark.createDataFrame(data, "id long, k long, t long, v int")
    res = with_time_sequence(
        df, ["k"], ["t", "id"], "t", rank="rank", size="size", prev={"pv": "v"}, next={"nv": "v"}, cumsum={"cs": "v"}
    )
    got = {r.id: (r.rank, r.size, r.pv, r.nv, r.cs) for r in res.collect()}
    assert len(got) == len(data)
    by_key = {}
    for row in sorted(data, key=lambda r: (r[1], r[2], r[0])):
        by_key.setdefault(row[1], []).append(row)
    for seq in by_key.values():
        running = None
        for pos, (i, _, _, v) in enumerate(seq):
            if v is not None:
                running = v if running is None else running + v
            want = (
                pos,
                len(seq),
                seq[pos - 1][3] if pos > 0 else None,
                seq[pos + 1][3] if pos + 1 < len(seq) else None,
                running,
            )
            assert got[i] == want, (i, got[i], want)


def long_key_plan(spark, build):
    """The optimized plan of ``build(clicks)`` for made-up clicks whose keys are all long."""
    clicks = spark.range(600).select(
        F.col("id").alias("click_seq"), (F.col("id") % 2).alias("ip"), (F.col("id") % 3).alias("app"), (F.col("id") % 5).alias("os"),
        (F.col("id") % 7).alias("channel"), F.timestamp_seconds("id").alias("click_time"),
    )
    spark.conf.set(PART_ROWS_CONF, "100")
    try:
        return build(clicks)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset(PART_ROWS_CONF)


def test_rolling_counts_of_long_keys_need_no_join_per_key_set(spark):
    wanted = {"a": ["ip"], "b": ["ip", "app"], "c": ["ip", "app", "os"]}
    one, all_sets = [long_key_plan(spark, lambda df: add_rolling_nuniques(df, w, "channel", HOUR_US)) for w in ({"a": ["ip"]}, wanted)]
    assert all_sets.count("Join") == one.count("Join") and all_sets.count("Repartition") == one.count("Repartition")


def test_rolling_channels_leave_out_later_clicks_of_the_same_time(spark):
    rows = [(i, 1, 10 + i) for i in range(4)]
    clicks = spark.createDataFrame(rows, "click_seq long, ip long, channel int").withColumn("click_time", F.timestamp_seconds(F.lit(1000)))
    found = add_rolling_nuniques(clicks, {"n": ["ip"]}, "channel", HOUR_US, later_ties=False)
    assert {r.click_seq: r.n for r in found.collect()} == {0: 1, 1: 2, 2: 3, 3: 4}


def test_rolling_spans_of_long_keys_never_join_the_clicks_with_their_counts(spark):
    plan = long_key_plan(spark, lambda df: rolling_nunique_spans(df, ["ip"], "channel", {"hour": HOUR_US, "day": 24 * HOUR_US}))
    # one to leave the long keys out of the short ones, one to find the parts in reach
    assert plan.count("Join") == 2
