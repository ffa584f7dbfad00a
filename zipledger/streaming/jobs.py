"""Continuously maintained reports and tables from growing sales facts.

All jobs are Structured Streaming queries over the file-stream source.
Their progress (consumed files) and state live in a checkpoint folder under
the session's ``spark.checkpoint.dir``; their outputs are written by
``foreachBatch`` functions that are idempotent per micro-batch, so a batch
replayed after a failure rewrites the same result instead of adding to it.

``trigger`` is passed to ``DataStreamWriter.trigger``: the default
``{"availableNow": True}`` processes everything present and stops, which is
also how the incremental (scheduled) variants run; ``{"processingTime":
"1 minute"}`` keeps a query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.functions.columns import utc_date
from zipledger.operators.repeat import repeat_rows
from zipledger.operators.summary import cells_from_lines, summarize
from zipledger.plans.lines import FACTS, warehouse_lines
from zipledger.plans.quality import QUARANTINE_COLUMNS, first_failing_reason, missing_buyers
from zipledger.plans.upserts import ORDER_DETAIL_COLUMNS
from zipledger.sources.schemas import SCHEMAS, WAREHOUSE_TABLES
from zipledger.sources.kept_tables import KeptTable
from zipledger.sources.storage import join_path
from zipledger.sources.tables import as_tables
from zipledger.streaming.sources import read_stream, stream_checkpoint, stream_output, stream_session

DIMENSIONS = tuple(name for name in WAREHOUSE_TABLES if not name.startswith("fact_"))
AVAILABLE_NOW = {"availableNow": True}


def run_query(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    if (trigger or AVAILABLE_NOW).get("availableNow") or (trigger or {}).get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _streamed_lines(spark: SparkSession, source: str, extra=()) -> DataFrame:
    """US lines of both channels, facts streamed, dimensions static."""
    tables = as_tables(spark, source, DIMENSIONS)
    streamed = tables.with_tables(
        fact_internet_sales=read_stream(spark, source, "fact_internet_sales"),
        fact_reseller_sales=read_stream(spark, source, "fact_reseller_sales"),
    )
    return warehouse_lines(streamed, "internet", extra=extra).unionByName(
        warehouse_lines(streamed, "reseller", extra=extra)
    )


REPORT_SCHEMA = (
    "ZipCode string, DistinctBuyers long, AverageAmountofTransactions decimal(23,4), "
    "TotalRevenue decimal(29,4), MostPopularProductCategory string"
)


def combined_report_query(
    spark: SparkSession,
    source: str,
    job: str = "stream_combined_report",
    trigger: dict | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    state_partitions: int | None = None,
):
    """Start the query that keeps the combined ZIP report current.

    State: partial sums per (ZIP, buyer, category), bounded by the number of
    buyers and categories rather than by sales lines, held in Spark's state
    store.  No watermark: late and out-of-order rows are never dropped.

    Update mode: a micro-batch emits only the cells it changed, with their
    running totals.  The sink puts them in place of the stored cells and
    sums up the report anew from those, never from sales lines.  Earlier copies
    stay until the new ones are complete, and replaying a batch writes the same
    values.
    """
    spark = stream_session(spark, state_partitions)
    output = output or stream_output(spark, job, source, "report")
    cells_table, report_table = KeptTable(spark, join_path(output, "cells")), report_store(spark, output)
    lines = _streamed_lines(spark, source).where(F.col("ZipCode").isNotNull())
    cells = cells_from_lines(lines, buyer="BuyerAlternateKey")

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        stored = cells_table.upsert(changed, ["ZipCode", "buyer", "category"], batch_id)
        report_table.write(summarize(stored), batch_id)
        changed.unpersist()

    writer = (
        cells.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint or stream_checkpoint(spark, job, source))
    )
    return run_query(writer, trigger), output


def report_store(spark: SparkSession, output: str) -> KeptTable:
    return KeptTable(spark, join_path(output, "zips"))


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """The report maintained by :func:`combined_report_query`, sorted by ZIP."""
    report = report_store(spark, output).read()
    if report is None:  # no sales yet
        report = spark.createDataFrame([], REPORT_SCHEMA)
    return report.select(
        "ZipCode",
        "DistinctBuyers",
        "AverageAmountofTransactions",
        "TotalRevenue",
        "MostPopularProductCategory",
    ).orderBy("ZipCode")


def stream_combined_report(spark: SparkSession, source: str) -> DataFrame:
    """Run the streaming combined report over all available rows and return the report."""
    _, output = combined_report_query(spark, source)
    return read_report(spark, output)


def incremental_combined_report(spark: SparkSession, source: str) -> DataFrame:
    """Fold fact rows not yet processed into the kept per-ZIP state; rewrite the report.

    Each call is one scheduled run: the checkpoint records which files were
    consumed, so a stopped run resumes without skipping or double counting.
    """
    _, output = combined_report_query(spark, source, job="incremental_combined_report")
    return read_report(spark, output)


def zip_daily_revenue_query(
    spark: SparkSession,
    source: str,
    trigger: dict | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    state_partitions: int | None = None,
):
    """Start the query maintaining revenue, units and lines per (ZIP, order day).

    Update mode: each micro-batch emits only the (ZIP, day) groups it
    changed; the sink puts them in place of the stored ones.
    """
    spark = stream_session(spark, state_partitions)
    job = "stream_zip_daily_revenue"
    output = output or stream_output(spark, job, source, "daily")
    lines = _streamed_lines(spark, source, extra={"order_day": utc_date("order_date")}).where(
        F.col("ZipCode").isNotNull() & F.col("order_day").isNotNull()
    )
    daily = lines.groupBy("ZipCode", "order_day").agg(
        F.sum("Revenue").alias("revenue"),
        F.sum("OrderQuantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )

    table = daily_store(spark, output)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "ZipCode",
            "order_day",
            F.col("revenue").cast("decimal(29,4)").alias("revenue"),
            F.col("units").cast("bigint").alias("units"),
            "lines",
        ).persist()
        table.upsert(changed, ["ZipCode", "order_day"], batch_id)
        changed.unpersist()

    writer = (
        daily.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint or stream_checkpoint(spark, job, source))
    )
    return run_query(writer, trigger), output


def daily_store(spark: SparkSession, output: str) -> KeptTable:
    return KeptTable(spark, output)


def stream_zip_daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Run the daily revenue stream over all available rows and return the table."""
    _, output = zip_daily_revenue_query(spark, source)
    daily = daily_store(spark, output).read()
    if daily is None:  # no sales yet
        return spark.createDataFrame(
            [], "ZipCode string, order_day date, revenue decimal(29,4), units long, lines long"
        )
    return daily.select("ZipCode", "order_day", "revenue", "units", "lines")


def order_upsert_query(
    spark: SparkSession,
    source: str,
    trigger: dict | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    state_partitions: int | None = None,
):
    """Start the query applying order-line changes to the current-lines table.

    The newest version per line id is a streaming aggregation in the state
    store (maximum of a struct that leads with modified_date), so an older
    version arriving later never replaces a newer one.  Update mode: each
    micro-batch puts the line ids it touched, with their newest version, in
    place of their stored rows, so the table always has one row per line id.
    """
    spark = stream_session(spark, state_partitions)
    job = "stream_order_upsert"
    output = output or stream_output(spark, job, source, "lines")
    changes = read_stream(spark, source, "order_detail").where(F.col("sales_order_detail_id").isNotNull())
    others = [c for c in ORDER_DETAIL_COLUMNS if c not in ("sales_order_detail_id", "modified_date")]
    newest = changes.groupBy("sales_order_detail_id").agg(
        F.max(F.struct(F.col("modified_date"), *[F.col(c) for c in others])).alias("_row")
    )

    table = lines_store(spark, output)

    def record(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select(
            "sales_order_detail_id",
            *[F.col(f"_row.{c}").alias(c) for c in ["modified_date", *others]],
        ).select(*ORDER_DETAIL_COLUMNS).persist()
        table.upsert(touched, ["sales_order_detail_id"], batch_id)
        touched.unpersist()

    writer = (
        newest.writeStream.outputMode("update")
        .foreachBatch(record)
        .option("checkpointLocation", checkpoint or stream_checkpoint(spark, job, source))
    )
    return run_query(writer, trigger), output


def lines_store(spark: SparkSession, output: str) -> KeptTable:
    return KeptTable(spark, output)


def current_lines(spark: SparkSession, output: str) -> DataFrame:
    """The current-lines table: one row per line id."""
    lines = lines_store(spark, output).read()
    return spark.createDataFrame([], SCHEMAS["order_detail"]) if lines is None else lines


def stream_order_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Run the order-line upsert stream over all available changes; return the table."""
    _, output = order_upsert_query(spark, source)
    return current_lines(spark, output)


def quarantine_query(
    spark: SparkSession,
    source: str,
    channel: str,
    trigger: dict | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    state_partitions: int | None = None,
):
    """Start the query validating one fact table's rows as they arrive.

    Copies of each distinct row are counted in Spark's state store (a
    streaming aggregation over all columns, update mode), so a copy is
    recognised however far apart it arrives.  Each batch puts the rows it
    touched into two tables: one copy of each clean row into ``clean``, and
    failed rows with their reason and all later copies into ``quarantined``,
    one row per copy.  Replaying a batch writes the same rows.
    """
    spark = stream_session(spark, state_partitions)
    job = f"stream_quarantine_lines_{channel}"
    output = output or stream_output(spark, job, source, "entries")
    fact_name, _ = FACTS[channel]
    tables = as_tables(spark, source)
    columns = [f.name for f in SCHEMAS[fact_name].fields]
    counted = read_stream(spark, source, fact_name).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_copies")
    )

    stores = {name: fact_store(spark, output, name) for name in ("clean", "quarantined")}

    def record(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        missing = missing_buyers(tables, batch, channel)
        checked = first_failing_reason(tables, batch, channel, missing).select(*columns, "_copies", "reason").persist()
        stores["clean"].upsert(checked.where("reason is null").select(*columns), columns, batch_id)
        failed = checked.where("reason is not null").select(*columns, "reason")
        later = checked.where("_copies > 1").select(*columns, (F.col("_copies") - 1).alias("_later"))
        copies = repeat_rows(later, "_later").withColumn("reason", F.lit("duplicate"))
        rows = failed.unionByName(copies.select(*columns, "reason")).persist()
        stores["quarantined"].upsert(rows, columns, batch_id)
        rows.unpersist()
        checked.unpersist()
        batch.unpersist()

    writer = (
        counted.writeStream.outputMode("update")
        .foreachBatch(record)
        .option("checkpointLocation", checkpoint or stream_checkpoint(spark, job, source))
    )
    return run_query(writer, trigger), output


def fact_store(spark: SparkSession, output: str, name: str) -> KeptTable:
    return KeptTable(spark, join_path(output, name))


def stored_facts(spark: SparkSession, output: str, name: str, channel: str) -> DataFrame:
    """The ``clean`` or ``quarantined`` rows so far, in the fact table's columns (and ``reason``)."""
    schema = SCHEMAS[FACTS[channel][0]]
    rows = fact_store(spark, output, name).read()
    if rows is None:
        rows = spark.createDataFrame([], schema)
        return rows if name == "clean" else rows.withColumn("reason", F.lit(None).cast("string"))
    return rows


def quarantined_rows(spark: SparkSession, output: str, channel: str) -> DataFrame:
    """Quarantined rows so far: failed first copies and every later copy."""
    _, buyer_fk = FACTS[channel]
    return stored_facts(spark, output, "quarantined", channel).select(
        F.lit(channel).alias("channel"),
        "sales_order_number",
        "sales_order_line_number",
        "product_key",
        F.col(buyer_fk).alias("buyer_key"),
        "reason",
    )


def clean_rows(spark: SparkSession, output: str, channel: str) -> DataFrame:
    """Clean rows so far: one copy of each distinct row whose checks all pass."""
    return stored_facts(spark, output, "clean", channel)


def stream_quarantine_lines(spark: SparkSession, source: str) -> DataFrame:
    """Validate both fact streams over all available rows; return the quarantined rows."""
    parts = []
    for channel in FACTS:
        _, output = quarantine_query(spark, source, channel)
        parts.append(quarantined_rows(spark, output, channel).select(*QUARANTINE_COLUMNS))
    return parts[0].unionByName(parts[1])
