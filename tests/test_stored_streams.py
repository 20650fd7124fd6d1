"""Streams over stored files: what is added between two runs is read once, and a stop at any write changes nothing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopflow.plans import expected_sql, jobs, streams
from shopflow.sources import archive, topic
from shopflow.sources.keyed import KeyedTable
from shopflow.sources.tables import BATCH_FILES, RAW_TABLES
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.fixture
def small_batches(spark):
    """Micro-batches of two files."""
    spark.conf.set(BATCH_FILES, "2")
    yield
    spark.conf.unset(BATCH_FILES)


def check_collected(spark, folder, out):
    """Topics, rejects and archive hold each message of the log once."""
    log = {r["msg_offset"]: r for r in spark.read.parquet(f"{folder}/app_log.parquet").collect()}
    routes = {r["msg_offset"]: r["route"] for r in spark.read.parquet(f"{out}/routed/batches").collect()}
    sent = [(r["topic"], int(r["key"]), r["value"]) for r in topic.read_topic(spark, f"{out}/topics").collect()]
    names = {"start": "APP_START", "event": "APP_EVENT"}
    assert sorted(sent) == sorted((names[r], o, log[o]["value"]) for o, r in routes.items() if r != "reject")
    refused = [r["msg_offset"] for r in spark.read.parquet(f"{out}/rejects/batches").collect()]
    assert sorted(refused) == sorted(o for o, r in routes.items() if r == "reject")
    lines = Counter((str(r["archive_dt"]), r["line"]) for r in archive.read_archive(spark, f"{out}/archive").collect())
    assert lines == Counter((str(r["arrival_time"].date()), r["value"] or "") for r in log.values())


def test_log_files_are_read_once(spark, odd, tmp_path, small_batches):
    """The second half arrives after the first run, together with copies of messages that were taken in before."""
    source, out = str(tmp_path / "app_log.parquet"), str(tmp_path / "out")
    log = spark.read.parquet(f"{odd}/app_log.parquet")
    middle = log.agg(F.percentile_approx("msg_offset", 0.5)).first()[0]
    log.where(F.col("msg_offset") <= middle).repartition(3).write.parquet(source)
    jobs.log_collect_job(spark, str(tmp_path), out).count()
    log.where(F.col("msg_offset") > middle - 500).repartition(3).write.mode("append").parquet(source)
    twice = jobs.log_collect_job(spark, str(tmp_path), out)
    assert_same(rows_of_spark(twice), rows_of_duck(duck(odd), expected_sql.statement("log_routes")), "log in two runs")
    check_collected(spark, str(tmp_path), out)


def stopping(patch, writes, stop):
    """Let the write number ``stop`` be the last one that is done."""
    done = []
    for owner, name in writes:
        def write(*args, _real=getattr(owner, name), **named):
            result = _real(*args, **named)
            done.append(1)
            if len(done) == stop:
                raise RuntimeError("stopped")
            return result
        patch.setattr(owner, name, write)


@pytest.mark.parametrize("stop", [1, 2, 3, 4])
def test_collector_stopped_after_a_write(spark, tiny, tmp_path, stop):
    out = str(tmp_path / "out")
    with pytest.MonkeyPatch.context() as patch:
        stopping(patch, [(KeyedTable, "write_batch"), (topic, "publish"), (archive, "add_lines")], stop)
        with pytest.raises(Exception, match="stopped"):
            jobs.log_collect_job(spark, tiny, out)
    again = jobs.log_collect_job(spark, tiny, out)
    assert_same(rows_of_spark(again), rows_of_duck(duck(tiny), expected_sql.statement("log_routes")), f"stopped after write {stop}")
    check_collected(spark, tiny, out)


def two_arrivals(spark, folder, target):
    """Two folders of tables: the orders created first, and all of them."""
    for name in RAW_TABLES:
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        rows.where("create_time < '2025-11-09'" if name == "order_info" else "true").write.parquet(f"{target}/{name}.parquet")
    return target, folder


def test_brand_streams_take_empty_tables(spark, odd, tmp_path):
    for name in RAW_TABLES:
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert streams.stream_brand_window(spark, str(tmp_path)).count() == 0
    assert streams.exactly_once_sink(spark, str(tmp_path)).count() == 0
