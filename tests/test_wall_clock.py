"""Times are wall-clock times: no result depends on the session's time zone or on how a table is stored."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plancast.functions.timegrid import HOURLY, MINUTELY
from plancast.sources.tables import table_path
from plancast.studies import audit, events, retail, streams
from plancast.studies.airline import parse_bookings


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_skipped_by_a_clock_change_is_an_hour(spark, zone):
    rows = spark.sql("SELECT timestamp_ntz'2024-03-10 02:10:30' AS ts")
    r = rows.select(HOURLY.floor("ts").alias("hour"), MINUTELY.floor("ts").alias("minute")).first()
    assert (r.hour, r.minute) == (dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10, 2, 10))


def test_steps_are_counted_across_a_clock_change(spark, zone):
    rows = spark.sql("SELECT timestamp_ntz'2024-03-09 23:00:00' AS a, timestamp_ntz'2024-03-10 05:30:00' AS b")
    r = rows.select(HOURLY.diff("a", "b").alias("on"), HOURLY.diff("b", "a").alias("back")).first()
    assert (r.on, r.back) == (6, -7)


def test_booking_time_is_the_written_one(spark, zone):
    rows = spark.createDataFrame([("A", "2017-03-12 02:30:00-05", 1.0), ("B", "n/a", 1.0)], "book_ref string, book_date string, total_amount double")
    found = {r.book_ref: r.book_ts for r in parse_bookings(rows).collect()}
    assert found == {"A": dt.datetime(2017, 3, 12, 2, 30), "B": None}


def test_stream_reads_a_table_stored_as_a_folder(spark, small_root, tmp_path):
    sales = spark.read.parquet(table_path(small_root, "sales_history"))
    sales.repartition(3).write.parquet(table_path(str(tmp_path), "sales_history"))
    one = streams.stream_sales_upsert(spark, small_root, str(tmp_path / "one"))
    many = streams.stream_sales_upsert(spark, str(tmp_path), str(tmp_path / "many"))
    key = lambda rows: sorted((r.store_nbr, r.item_nbr, r.date, round(r.unit_sales, 6), r.onpromotion) for r in rows.collect())
    assert key(one) == key(many) != []


def test_unknown_event_type_gets_a_plan(spark, odd_root):
    plan = events.web_autoscale_plan(spark, odd_root)
    assert plan.where(F.col("event_type").isNull()).count() == 168


def test_hot_series_is_summed_before_it_is_moved(spark, small_root):
    raw = spark.read.parquet(table_path(small_root, "sales_history"))
    plan = retail.clean_daily_sales(raw)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION" not in plan and "partial_sum" in plan


def test_audit_reads_the_tables_a_job_wrote_and_fails_an_empty_one(spark, tmp_path):
    def job(session, root):
        session.range(3).write.mode("overwrite").parquet(f"{root}/full")
        session.range(0).write.mode("overwrite").parquet(f"{root}/empty")
        return session.createDataFrame([("full", f"{root}/full"), ("empty", f"{root}/empty")], "table_name string, path string")

    found = {r.table_name: r.status for r in audit.run_and_audit(spark, str(tmp_path), {"job": job}, out_root=str(tmp_path / "out")).collect()}
    assert found == {"job.full": "PASS", "job.empty": "FAIL", "TOTAL": "FAIL"}
    assert spark.read.parquet(str(tmp_path / "full")).count() == 3
