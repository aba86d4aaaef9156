"""Audits of the input tables and of the outputs of a batch of case-study runs."""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plancast.session import shared_dir
from plancast.sources.audit import audit_tables
from plancast.sources.tables import table_path

INPUT_TABLES = [
    "sales_history", "sales_requests", "item_master", "store_master", "bookings", "tickets", "ticket_legs",
    "flights", "atm_days", "server_cpu", "sensor_readings", "warehouse_orders",
]


def run_key(root: str) -> str:
    """A stable folder name for state that belongs to one input folder."""
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def table_row_audit(
    spark: SparkSession, root: str, expectations: Sequence[tuple[str, int]] | None = None, report_path: str | None = None
) -> DataFrame:
    """Row audit of the input tables (default floor 1 each), written as a CSV report."""
    exp = expectations or [(t, 1) for t in INPUT_TABLES]
    out = audit_tables(spark, [(name, table_path(root, name), floor) for name, floor in exp])
    path = report_path or shared_dir(spark, "reports", run_key(root), "table_row_audit")
    out.write.mode("overwrite").option("header", True).csv(path)
    return out


def run_and_audit(
    spark: SparkSession,
    root: str,
    runs: dict[str, Callable[[SparkSession, str], DataFrame]],
    floors: dict[str, int] | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Run each job in turn, write its output table, then audit every output.

    A job that writes its own tables returns their ``table_name`` and ``path``; these
    are audited where they lie, with floors named ``<job>.<table_name>``.
    """
    base = out_root or shared_dir(spark, "batches", run_key(root))
    exp = []
    for name, fn in runs.items():
        out = fn(spark, root)
        if {"table_name", "path"} <= set(out.columns):
            written = [(f"{name}.{r.table_name}", r.path) for r in out.select("table_name", "path").collect()]
        else:
            written = [(name, posixpath.join(base, name))]
            out.write.mode("overwrite").parquet(written[0][1])
        exp += [(table, path, (floors or {}).get(table, 1)) for table, path in written]
    return audit_tables(spark, exp)
