"""Models, stores and streams: learning, resumption, scoring coverage and restarts."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from clicklens.plans import ingest
from clicklens.sources.store import committed_attempt, write_parquet_once


def test_write_once_reuses_finished_attempt(spark):
    base = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    first = write_parquet_once(spark, f"{base}/t", spark.range(5))
    second = write_parquet_once(spark, f"{base}/t", spark.range(7))
    assert first == second and spark.read.parquet(second).count() == 5
    assert committed_attempt(spark, f"{base}/missing") is None


def test_ingest_is_idempotent(spark, small_dir):
    a = ingest.ingest_click_log(spark, small_dir)
    b = ingest.ingest_click_log(spark, small_dir)
    assert a == b
    q = spark.read.parquet(f"{a}/quarantine")
    assert q.filter(F.col("reason").isNull()).count() == 0


@pytest.fixture(scope="module")
def arriving_files(spark, data_root):
    """The sf0.001 click log cut into four files that arrive in two rounds."""
    root = tempfile.mkdtemp(prefix="arrivals-", dir=spark.conf.get("spark.checkpoint.dir"))
    table = pq.read_table(f"{data_root}/sf0.001/click_log.parquet")
    chunk = (table.num_rows + 3) // 4
    os.makedirs(f"{root}/src")
    for i in range(4):
        pq.write_table(table.slice(i * chunk, chunk), f"{root}/later_{i}.parquet")
    return root


def test_cluster_session_without_checkpoint_folder_is_refused():
    from clicklens.sources.store import work_dir

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        conf = Conf()
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(Session(), "features")
