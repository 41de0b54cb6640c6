"""Streaming jobs: results after stops and restarts equal the batch results."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from txrisk.sources.tables import VersionedTable


def _split_into_files(spark, df, folder, parts):
    """Write `df` as `parts` files, one folder write per part, in order."""
    ordered = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        ordered.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def staged_payments(spark, tmp_path):
    src = spark.read.parquet(f"{data_dir('odd')}/payments.parquet")
    folder = str(tmp_path / "payments")
    _split_into_files(spark, src, folder, 4)
    return folder


def test_readers_find_a_complete_version(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, path).read()
    first, table = VersionedTable(spark, path), VersionedTable(spark, path, keep=2)
    first.write(spark.range(1), 0)
    opened = table.read()
    for version in (1, 2, 3, 3):
        table.write(spark.range(version + 1), version)
    # A version whose files are still being written has no mark yet.
    half = tmp_path / "table" / "version-000000000009-unfinished"
    half.mkdir()
    assert table.read().count() == 4
    assert opened.count() == 1 and half.exists()
    assert len(os.listdir(path)) == 4
