"""Stream jobs: results equal their reference SQL, replays add nothing, the watermark law holds."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_table, table_path
from lakeshore.streaming import jobs
from lakeshore.streaming import orders as stream
from lakeshore.streaming.sql import reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_stream_job_matches_reference_sql(spark, small_folder, name):
    assert_same_rows(getattr(jobs, name)(spark, small_folder), small_folder, reference_sql()[name])


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_stream_job_matches_reference_sql_on_odd_rows(spark, odd_folder, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_folder), odd_folder, reference_sql()[name])


def test_rerun_and_lost_checkpoint_add_no_rows(spark, odd_folder):
    workspace = new_workspace(spark, "test-replay")
    table = f"{workspace}/raw"
    source = table_path(odd_folder, "order_messages")
    stream.drain_orders(spark, source, table, f"{workspace}/ck1").awaitTermination()
    first = stream.read_raw_table(spark, table).count()
    stream.drain_orders(spark, source, table, f"{workspace}/ck1").awaitTermination()
    stream.drain_orders(spark, source, table, f"{workspace}/ck2").awaitTermination()
    after = stream.read_raw_table(spark, table)
    assert after.count() == first
    assert after.select(*jobs.BRONZE_COLUMNS[2:5]).distinct().count() == first
    distinct = read_table(spark, odd_folder, "order_messages").select("topic", "partition", "offset").distinct()
    assert first == distinct.count()


def test_raw_table_is_partitioned_by_ingestion_date(spark, tiny_folder):
    workspace = new_workspace(spark, "test-layout")
    table = f"{workspace}/raw"
    stream.drain_orders(spark, table_path(tiny_folder, "order_messages"), table, f"{workspace}/ck").awaitTermination()
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    assert any(n.startswith("ingestion_date=") for n in names)


def test_empty_batch_writes_nothing(spark, tiny_folder):
    workspace = new_workspace(spark, "test-empty")
    table = f"{workspace}/raw"
    stream.create_raw_table(spark, table)
    empty = read_table(spark, tiny_folder, "order_messages").limit(0)
    assert stream.append_new_positions(empty, table) == 0
    assert stream.read_raw_table(spark, table).count() == 0


def _check_watermark_law(kept_rows, source_ids):
    hours48 = dt.timedelta(hours=48)
    by_id: dict[str, list[dt.datetime]] = {}
    for r in kept_rows:
        by_id.setdefault(r["order_id"], []).append(r["event_time"])
    for times in by_id.values():
        times.sort()
        assert all(b - a >= hours48 for a, b in zip(times, times[1:]))
    return by_id


def test_dedup_within_watermark_law(spark, odd_folder):
    kept = jobs.stream_order_dedup_watermark(spark, odd_folder).collect()
    by_id = _check_watermark_law(kept, None)
    assert len({(r["kafka_partition"], r["kafka_offset"]) for r in kept}) == len(kept)
    # Order ids occurring at exactly one position are kept (single batch:
    # the watermark starts below every event time).
    shredded = jobs.cleanse.shred_orders(stream.read_raw_table(spark, _drained_table(spark, odd_folder)))
    valid = shredded.filter(F.col("is_valid_json") & F.col("event_time").isNotNull())
    singles = valid.groupBy("order_id").count().filter("count = 1").select("order_id").collect()
    assert {r["order_id"] for r in singles} <= set(by_id)


def _drained_table(spark, folder):
    _, table = jobs._drained(spark, folder, "test-dedup-source")
    return table


class KeptState:
    """The group state of one key, as Spark hands it to the function."""

    exists, hasTimedOut, get = False, False, None

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, timestamp):
        self.timeout = timestamp

    def update(self, value):
        self.exists, self.get = True, value


def test_one_state_keeps_many_orders_apart():
    """Rows made up for the test: order ids that share a state, over two batches."""
    columns = ["order_id", "event_time", "kafka_partition", "kafka_offset"]
    day = lambda number: pd.Timestamp(2024, 1, number)
    batches = [
        [("a", day(1), 0, 1), ("b", day(1), 0, 2), ("a", day(2), 0, 3), (None, day(1), 0, 4), (None, day(1), 0, 5)],
        [("b", day(2), 0, 6), ("a", day(4), 0, 7), ("c", day(2), 0, 8)],
    ]
    state = KeptState()
    kept = [row for rows in batches for part in stream.keep_spaced_orders((0,), iter([pd.DataFrame(rows, columns=columns)]), state) for row in part["kafka_offset"]]
    assert kept == [1, 2, 4, 5, 7, 8]
