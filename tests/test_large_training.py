"""Training that takes no more disk and time than it needs."""

import time

import numpy as np
import pandas as pd
from clicklens.sources.store import SHUFFLE_CLEANUP_KEY, shuffle_files_removed


def files_on_disk(spark) -> int:
    return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()


def test_shuffle_files_go_with_their_query(spark, tmp_path):
    before = files_on_disk(spark)
    with shuffle_files_removed(spark):
        spark.range(1000).repartition(5, "id").write.parquet(f"{tmp_path}/rows")
    for _ in range(50):
        if files_on_disk(spark) <= before:
            break
        time.sleep(0.1)
    assert files_on_disk(spark) <= before
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
