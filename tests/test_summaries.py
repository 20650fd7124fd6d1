"""Device summaries: exact for few devices, close for many, and unmoved by repeats, order and a stop."""

import pytest
from pyspark.sql import functions as F

from shopflow.operators import device_days
from shopflow.plans import expected_sql, summaries
from shopflow.sources.commit import Progress
from shopflow.sources.together import TablesTogether
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark


def test_large_days_are_close(spark):
    # Made-up devices: 60,000 on each of three days, half of them back on the next day.
    starts = spark.range(180_000).select(F.expr("date_add(date'2025-01-01', int(id / 60000))").alias("dt"),
                                         F.expr("string(id % 60000 + 30000 * int(id / 60000))").alias("mid"))
    kept = 4_096
    stored = device_days.summaries(starts, kept)
    assert stored.groupBy("dt").count().agg(F.max("count")).first()[0] < kept + 10
    found = device_days.period(stored, "2025-01-02", "2025-01-03").first()
    exact = {"active": 90_000, "new_devices": 60_000, "returning_devices": 30_000}
    assert all(abs(found[name] - number) < 0.05 * 120_000 for name, number in exact.items())
    assert found["active"] == found["new_devices"] + found["returning_devices"]
    again = device_days.summaries(starts.union(starts).orderBy(F.desc("mid")), kept)
    assert device_days.period(again, "2025-01-02", "2025-01-03").first() == found
    assert device_days.period(stored, "2024-01-01", "2024-12-31").first()[2:] == (0, 0, 0)


def test_summaries_of_two_runs_and_a_stop(spark, odd, tmp_path, monkeypatch):
    out, log = str(tmp_path / "out"), spark.read.parquet(f"{odd}/app_log.parquet")
    log.where("msg_offset < 1500").write.parquet(f"{tmp_path}/early/app_log.parquet")
    summaries.period_devices(spark, f"{tmp_path}/early", out=out)
    with monkeypatch.context() as stopped:
        stopped.setattr(Progress, "record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            summaries.period_devices(spark, odd, out=out)
    assert rows_of_spark(summaries.period_devices(spark, odd, out=out)) == rows_of_spark(summaries.period_devices(spark, odd))


def test_sale_details_run_again(spark, odd, tmp_path):
    first = rows_of_spark(summaries.sale_detail_daily(spark, odd, f"{tmp_path}/out"))
    assert rows_of_spark(summaries.sale_detail_daily(spark, odd, f"{tmp_path}/out")) == first


def test_ledger_of_two_runs_with_stops_after_each_write(spark, odd, tmp_path, monkeypatch):
    out, early = str(tmp_path / "out"), str(tmp_path / "early")
    for name in ("order_info", "order_detail"):
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        middle = rows.agg(F.expr("timestamp_seconds(avg(unix_seconds(arrival_time)))")).first()[0]
        rows.where(F.col("arrival_time") < F.lit(middle)).write.parquet(f"{early}/{name}.parquet")
    write = TablesTogether.write

    def stop_after(table):
        def written(self, name, rows):
            write(self, name, rows)
            if name == table:
                raise RuntimeError("stopped")
        return written

    def run_with_stops(folder):
        for table in ("orders", "lines", "ledger"):
            with monkeypatch.context() as stopped:
                stopped.setattr(TablesTogether, "write", stop_after(table))
                with pytest.raises(RuntimeError):
                    summaries.sales_ledger(spark, folder, out)
        return rows_of_spark(summaries.sales_ledger(spark, folder, out))

    expected = expected_sql.statement("sales_ledger")
    run_with_stops(early)
    assert_same(run_with_stops(odd), rows_of_duck(duck(odd), expected), "after a second run")
    assert_same(rows_of_spark(summaries.sales_ledger(spark, odd, out)), rows_of_duck(duck(odd), expected), "run again")
