"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema skips schema inference and keeps column types
stable whatever the files hold; Catalyst still prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

_DDL = {
    "sales_history": "id BIGINT, date DATE, store_nbr BIGINT, item_nbr BIGINT, unit_sales DOUBLE, onpromotion STRING",
    "sales_requests": "id BIGINT, date DATE, store_nbr BIGINT, item_nbr BIGINT, onpromotion BOOLEAN",
    "item_master": "item_nbr BIGINT, family STRING, class INT, perishable INT",
    "store_master": "store_nbr BIGINT, city STRING, store_type STRING, cluster INT",
    "bookings": "book_ref STRING, book_date STRING, total_amount DOUBLE",
    "tickets": "ticket_no STRING, book_ref STRING, passenger_id STRING",
    "ticket_legs": "ticket_no STRING, flight_id BIGINT, fare_conditions STRING, amount DOUBLE",
    "flights": (
        "flight_id BIGINT, flight_no STRING, scheduled_departure TIMESTAMP_NTZ, "
        "departure_airport STRING, arrival_airport STRING, status STRING"
    ),
    "atm_days": (
        "atm_id STRING, date DATE, total_withdrawals DOUBLE, holiday_flag INT, "
        "special_event_flag INT, previous_day_cash_level DOUBLE"
    ),
    "server_cpu": "server_id STRING, ts TIMESTAMP_NTZ, cpu_pct DOUBLE",
    "sensor_readings": (
        "machine_id STRING, ts TIMESTAMP_NTZ, oil_temperature DOUBLE, tp2 DOUBLE, tp3 DOUBLE, "
        "dv_pressure DOUBLE, reservoirs DOUBLE, motor_current DOUBLE, comp DOUBLE, pressure_switch DOUBLE"
    ),
    "warehouse_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ"
    ),
    "hourly_load": "region STRING, ts TIMESTAMP_NTZ, load_mw DOUBLE",
    "monthly_passengers": "line_id STRING, month STRING, passengers BIGINT",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
}

# Schemas as DDL strings, accepted by every reader and by createDataFrame.
RAW_SCHEMAS: dict[str, str] = dict(_DDL)


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(root, name))
