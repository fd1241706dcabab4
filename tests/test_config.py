"""Cluster sizing and work folders."""

from __future__ import annotations

from usagemine.config import checkpoint_base, scale_settings, work_dir


def test_scale_settings_size_partitions_from_input():
    big = scale_settings(100 * 1024**4, 8000)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (256 * 1024**2))
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    small = scale_settings(10 * 1024**2, 64)
    assert small["spark.sql.shuffle.partitions"] == str(3 * 64)


def test_scale_settings_compress_shuffles_more_when_partitions_are_written_one_by_one():
    assert scale_settings(100 * 1024**4, 8000)["spark.io.compression.codec"] == "zstd"
    assert scale_settings(201 * 256 * 1024**2, 8)["spark.io.compression.codec"] == "zstd"
    assert "spark.io.compression.codec" not in scale_settings(200 * 256 * 1024**2, 8)


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    base = checkpoint_base(spark)
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(base) and second.startswith(base)
