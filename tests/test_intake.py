"""Jobs that add new input to stored tables: equal to their statements, also after a stop and when run again."""

import pytest

from shopflow.plans import expected_sql, intake
from shopflow.sources.commit import Progress
from shopflow.sources.together import TablesTogether
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

JOBS = ["change_dimensions_job", "dimension_history_job", "order_intake_job"]


def part_of(spark, source, target, condition_of):
    """A copy of the tables with only those rows that had come by some point."""
    for name, condition in condition_of.items():
        spark.read.parquet(f"{source}/{name}.parquet").where(condition).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", JOBS)
def test_result_stop_and_rerun(spark, odd, tmp_path, monkeypatch, job):
    run, out = getattr(intake, job), str(tmp_path / "out")
    expected = rows_of_duck(duck(odd), expected_sql.statement(job))
    with monkeypatch.context() as stopped:
        stopped.setattr(Progress, "record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            run(spark, odd, out)
    assert_same(rows_of_spark(run(spark, odd, out)), expected, job + " after a stop")
    assert_same(rows_of_spark(run(spark, odd, out)), expected, job + " run again")


@pytest.mark.parametrize("job,early", [
    ("change_dimensions_job", {"binlog": "seq <= 3000"}),
    ("order_intake_job", {"order_info": "arrival_time < '2025-11-08 13:00:00'", "base_province": "true", "user_info": "true"}),
    ("dimension_history_job", {t: "seq <= 100" for t in intake.DIMENSION_KEYS}),
])
def test_two_runs_equal_one(spark, odd, tmp_path, job, early):
    out = str(tmp_path / "out")
    getattr(intake, job)(spark, part_of(spark, odd, str(tmp_path / "early"), early), out).count()
    assert_same(rows_of_spark(getattr(intake, job)(spark, odd, out)), rows_of_duck(duck(odd), expected_sql.statement(job)), job)


def test_unusable_changes_are_stored(spark, tmp_path):
    # Made-up changes: a quoted number, a missing id, a later change without the name.
    rows = [(1, "base_province", "insert", '{"id":"7","name":"A","area_code":12}'), (2, "base_province", "update", '{"name":"B"}'),
            (3, "base_province", "update", '{"id":7,"iso_code":"X"}'), (4, "user_info", "insert", '{"id":1,"birthday":"2001-02-30","gender":"M"}'),
            (5, "base_trademark", "delete", '{"tm_id":1}')]
    spark.createDataFrame(rows, "seq long, table string, type string, data string").write.parquet(f"{tmp_path}/binlog.parquet")
    found = {(r["source"], r["id"]): r for r in intake.change_dimensions_job(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert set(found) == {("base_province", 7), ("user_info", 1)}
    assert (found["base_province", 7]["name"], found["base_province", 7]["iso_code"]) == (None, "X")
    assert (found["user_info", 1]["birthday"], found["user_info", 1]["gender"]) == (None, "M")
    assert [r["seq"] for r in spark.read.parquet(f"{tmp_path}/out/rejects/batches").collect()] == [2]


def test_event_tables_after_stops_and_in_two_runs(spark, odd, tmp_path, monkeypatch):
    out, expected = str(tmp_path / "out"), rows_of_duck(duck(odd), expected_sql.statement("event_tables"))
    intake.event_tables(spark, part_of(spark, odd, str(tmp_path / "early"), {"app_log": "msg_offset < 1500"}), out)
    with monkeypatch.context() as stopped:
        stopped.setattr(TablesTogether, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            intake.event_tables(spark, odd, out)
    assert_same(rows_of_spark(intake.event_tables(spark, odd, out)), expected, "after a stop")
    assert_same(rows_of_spark(intake.event_tables(spark, odd, out)), expected, "run again")
