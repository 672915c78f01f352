"""Where writers put files: the session's own file system, under exact names."""

from __future__ import annotations

import os

import pytest
from pitlane.sinks.paths import arrow_address, full_path, open_folder


@pytest.fixture()
def cluster_default(spark):
    """Hadoop settings whose default file system is not the local disk."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://names.invalid:8020")
    yield
    conf.set("fs.defaultFS", before)


def test_paths_without_scheme_belong_to_the_default_file_system(spark, cluster_default):
    assert full_path(spark, "/exports/a b") == "hdfs://names.invalid:8020/exports/a b"
    assert full_path(spark, "file:/exports") == "file:/exports"
    assert full_path(spark, "s3a://bucket/exports") == "s3a://bucket/exports"


def test_addresses_for_tasks():
    assert arrow_address("s3a://bucket/a+b/50%") == "s3://bucket/a%2Bb/50%25"
    assert arrow_address("hdfs://names.invalid:8020/a b") == "hdfs://names.invalid:8020/a%20b"
    assert open_folder("file:/a b/c%41")[1] == "/a b/c%41"
