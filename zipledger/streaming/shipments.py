"""Alerts for orders that are not shipped in time, while orders stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.sources.kept_tables import KeptLog, KeptTable
from zipledger.sources.storage import join_path
from zipledger.streaming.jobs import run_query
from zipledger.streaming.sources import read_stream, stream_checkpoint, stream_output, stream_session

DAYS_ALLOWED = 7
CANCELLED = 6
DAY = 86_400_000_000  # microseconds
ALERT_SCHEMA = "sales_order_id long, customer_id long, order_date timestamp, deadline timestamp"
ALERT_COLUMNS = ("sales_order_id", "customer_id", "order_date", "deadline")


def deadline(days: int) -> Column:
    """The exact number of seconds after the order, also across changes of the clocks."""
    return F.timestamp_micros(F.unix_micros("order_date") + F.lit(days * DAY))


def late_shipment_query(
    spark: SparkSession,
    source: str,
    trigger: dict | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    days: int = DAYS_ALLOWED,
):
    """Start the query; returns it and its output folder.

    The newest order date seen is the clock.  An order that is shipped late
    raises its alert at once.  One that is not shipped waits in the table of
    open orders until later orders show that its deadline has passed.  Every
    batch starts from the open orders and the clock as they were before it and
    writes its alerts into a folder of its own, so repeating a batch after a
    stop neither loses nor repeats an alert.
    """
    spark = stream_session(spark)
    job = "late_shipment_alerts"
    output = output or stream_output(spark, job, source, "orders")
    waiting, clock = (KeptTable(spark, join_path(output, name)) for name in ("open", "clock"))
    alerts = alert_log(spark, output)
    orders = read_stream(spark, source, "order_header").select(
        "sales_order_id", "customer_id", "order_date", "ship_date", "status", deadline(days).alias("deadline")
    )

    def record(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before, earlier = waiting.read(batch_id), clock.read(batch_id)
        dates = batch.select(F.col("order_date").alias("now"))
        seen = dates if earlier is None else dates.unionByName(earlier)
        now = clock.write(seen.agg(F.max("now").alias("now")), batch_id).select(F.unix_micros("now")).first()[0]
        active = batch.where(~F.col("status").eqNullSafe(CANCELLED))
        unshipped = active.where("ship_date is null").select(*ALERT_COLUMNS)
        if before is not None:
            unshipped = unshipped.unionByName(before)
        overdue = F.coalesce(F.unix_micros("deadline") < F.lit(now).cast("long"), F.lit(False))
        shipped_late = active.where("ship_date > deadline").select(*ALERT_COLUMNS)
        alerts.write(shipped_late.unionByName(unshipped.where(overdue)), batch_id)
        waiting.write(unshipped.where(~overdue), batch_id)
        batch.unpersist()

    writer = orders.writeStream.foreachBatch(record).option(
        "checkpointLocation", checkpoint or stream_checkpoint(spark, job, source)
    )
    return run_query(writer, trigger), output


def alert_log(spark: SparkSession, output: str) -> KeptLog:
    return KeptLog(spark, join_path(output, "alerts"))


def late_shipment_alerts(spark: SparkSession, source: str) -> DataFrame:
    """One row per order not shipped within seven days, over all orders available now."""
    _, output = late_shipment_query(spark, source)
    alerts = alert_log(spark, output).read()
    return spark.createDataFrame([], ALERT_SCHEMA) if alerts is None else alerts
