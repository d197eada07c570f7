"""Cases that small tables don't show: huge score counts, clicks far apart in time, nested input folders."""

import pytest
from pyspark.sql import functions as F

from clicklens.operators.metrics import _auc_from_histogram
from clicklens.sources import store


def test_auc_with_more_pairs_than_a_long_holds(spark):
    half = 5_000_000_000
    rows = spark.createDataFrame([("r", 0, 0, half), ("r", 1, half, 0)], "run string, cell long, _m_pos long, _m_neg long")
    got = _auc_from_histogram(rows, ["run"], "cell", F.col("cell")).first()
    assert (got.pos, got.neg, got.auc) == (half, half, pytest.approx(1.0))


def test_fingerprint_sees_nested_files(spark, tmp_path):
    folder = tmp_path / "year=2026" / "month=05"
    folder.mkdir(parents=True)
    (folder / "a.parquet").write_text("a")
    before = store.input_fingerprint(spark, [str(tmp_path)])
    (folder / "b.parquet").write_text("b")
    assert store.input_fingerprint(spark, [str(tmp_path)]) != before
