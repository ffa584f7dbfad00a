"""Publishing: run the four reports together and export a report as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.operators.summary import summarize
from zipledger.plans.lines import channel_cells
from zipledger.plans.reports import report_combined, report_internet, report_oltp, report_reseller
from zipledger.sources.export import read_report_csv, write_report_csv
from zipledger.sources.schemas import ALL_TABLES, WAREHOUSE_TABLES
from zipledger.sources.storage import cut_lineage, table_location, write_table
from zipledger.sources.tables import as_tables

REPORTS = {
    "internet": report_internet,
    "reseller": report_reseller,
    "combined": report_combined,
    "oltp": report_oltp,
}


def all_reports(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Run the four ZIP reports, write each as its own table and return them tagged.

    The warehouse facts are read once: their partial sums per (ZIP, buyer,
    category, channel) are checkpointed and the internet, reseller and
    combined reports are all summarized from them.
    """
    tables = as_tables(spark, source, ALL_TABLES)
    cells = cut_lineage(channel_cells(tables))
    built = {
        "internet": summarize(cells.where(F.col("channel") == "internet")),
        "reseller": summarize(cells.where(F.col("channel") == "reseller")),
        "combined": summarize(cells),
        "oltp": report_oltp(spark, tables),
    }
    written = []
    for name, report in built.items():
        stored = write_table(report, spark, f"report_{name}", folder)
        written.append(stored.select(F.lit(name).alias("Report"), "*"))
    combined = written[0]
    for report in written[1:]:
        combined = combined.unionByName(report)
    return combined.orderBy("Report", "ZipCode")


def export_report(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Write the combined report as CSV into ``folder`` and read it back."""
    target = folder or table_location(spark, "export_report")
    report = report_combined(spark, as_tables(spark, source, WAREHOUSE_TABLES))
    write_report_csv(report, target)
    return read_report_csv(spark, target).orderBy("ZipCode")
