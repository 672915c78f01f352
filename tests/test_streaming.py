"""Streaming refresh, landing and fetch health against the batch results."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlane.plans.tables import flat_tables, race_results, row_counts, tables_of_documents
from pitlane.sources.responses import stored_documents
from pitlane.sources.tables import read_responses
from pitlane.streaming.health import start_health
from pitlane.streaming.landing import start_landing
from pitlane.streaming.refresh import STORE, read_store, read_tables, refresh_batch, refreshed_row_counts, start_refresh
from tests.builders import log, response, result, results_body


def _split_by_arrival(spark, responses, folder, parts=3):
    """Lay the log out as ``parts`` files in landed_at order (one stream batch each)."""
    ordered = responses.withColumn(
        "_slice", F.ntile(parts).over(Window.orderBy("landed_at", "response_id")))
    for i in range(1, parts + 1):
        (ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1)
         .write.parquet(os.path.join(folder, f"slice={i:02d}")))


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _same(left, right):
    return Counter(map(tuple, left.collect())) == Counter(map(tuple, right.collect()))


@pytest.fixture()
def arrivals(spark, data_root, scratch):
    responses = read_responses(spark, os.path.join(data_root, "odd"))
    folder = os.path.join(scratch, "log")
    _split_by_arrival(spark, responses, folder)
    return responses, folder


class Stop(RuntimeError):
    pass


def test_refresh_survives_a_crash_mid_batch(spark, arrivals, scratch):
    responses, folder = arrivals
    out, checkpoint = os.path.join(scratch, "tables"), os.path.join(scratch, "checkpoint")

    def crash(batch_id, step):
        if batch_id == 1 and step == "race_results":
            raise Stop("stop after race_results of batch 1")

    first = start_refresh(_stream(spark, folder, responses.schema), out, checkpoint, hook=crash)
    with pytest.raises(Exception):
        first.awaitTermination()
    start_refresh(_stream(spark, folder, responses.schema), out, checkpoint).awaitTermination()
    schemas = {name: df.schema for name, df in flat_tables(responses).items()}
    refreshed = read_tables(spark, out, schemas)
    for name, expected in flat_tables(responses).items():
        assert _same(refreshed[name], expected), name
    assert _same(refreshed_row_counts(spark, out, responses.schema), row_counts(flat_tables(responses)))
    assert _same(refreshed["race_results"], race_results(responses))


def test_streaming_landing_keeps_each_valid_response_once(spark, arrivals, scratch):
    responses, folder = arrivals
    landing = os.path.join(scratch, "landing")
    for query in start_landing(_stream(spark, folder, responses.schema), landing,
                               os.path.join(scratch, "quarantine"), os.path.join(scratch, "ck")):
        query.awaitTermination()
    landed = spark.read.parquet(landing)
    assert landed.count() == landed.select("response_id").distinct().count()
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    total = responses.select("response_id").distinct().count()
    assert landed.count() + quarantined.select("response_id").distinct().count() == total


def test_hourly_health_counts_every_response(spark, arrivals, scratch):
    responses, folder = arrivals
    out = os.path.join(scratch, "health")
    start_health(_stream(spark, folder, responses.schema), out,
                 os.path.join(scratch, "ck")).awaitTermination()
    hourly = spark.read.parquet(out)
    assert hourly.agg(F.sum("responses")).first()[0] == responses.select("response_id").distinct().count()
    assert hourly.where(F.col("responses") != F.col("ok") + F.col("failed")).count() == 0


def test_readers_see_the_old_tables_until_a_refresh_is_complete(spark, arrivals, scratch):
    responses, _ = arrivals
    out = os.path.join(scratch, "tables")
    schemas = {name: df.schema for name, df in flat_tables(responses).items()}
    old, new = responses.where("response_id % 2 = 0"), responses.where("response_id % 2 = 1")
    refresh_batch(old, 0, out)
    expected = row_counts(flat_tables(old))

    for step in ("stored", *schemas):
        def crash(batch_id, done, step=step):
            # whatever is written by now, readers see the tables of the first batch
            if done == step:
                assert _same(row_counts(read_tables(spark, out, schemas)), expected)
                raise Stop(step)
        with pytest.raises(Stop):
            refresh_batch(new, 1, out, hook=crash)
        assert _same(row_counts(read_tables(spark, out, schemas)), expected)
    for _ in range(2):  # run again after the crashes, then once more as if its end had not been noted
        refresh_batch(new, 1, out)
        assert _same(row_counts(read_tables(spark, out, schemas)), row_counts(flat_tables(responses)))


def test_folders_do_not_grow_with_seasons(spark, scratch):
    body = results_body(2020, 1, [result("a", "1")])
    responses = log(spark, [response(i, "results", 2020, 1, body, series=f"s{i}") for i in range(200)])
    refresh_batch(responses, 0, scratch)
    for table in (STORE, "race_results"):
        refreshed, = os.listdir(os.path.join(scratch, table))
        assert sum(name.startswith("bucket=") for name in os.listdir(os.path.join(scratch, table, refreshed))) <= 32
    schemas = {name: df.schema for name, df in flat_tables(responses).items()}
    assert read_tables(spark, scratch, schemas)["race_results"].count() == 200


def test_tables_from_the_store_need_no_second_pick(spark, arrivals, scratch):
    responses, _ = arrivals
    refresh_batch(responses, 0, scratch)
    stored = read_store(spark, scratch, responses.schema).localCheckpoint()
    tables = tables_of_documents(lambda kind: stored_documents(stored, kind))
    plan = tables["race_results"]._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan
    for name, expected in flat_tables(responses).items():
        assert _same(tables[name], expected), name
