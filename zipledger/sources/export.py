"""Export a ZIP report as delimited text for formatting in other tools.

The files are comma-separated with one header row.  ZIP codes are written
as text, so leading zeros and blanks survive; fields with commas, quotes or
blanks at either end are quoted; nulls are empty unquoted fields and an
empty string is a quoted empty field.  Reading the files back with the
report's schema returns exactly the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipledger.functions.columns import AVERAGE_TYPE, TOTAL_TYPE

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("ZipCode", T.StringType()),
        T.StructField("DistinctBuyers", T.LongType()),
        T.StructField("AverageAmountofTransactions", AVERAGE_TYPE),
        T.StructField("TotalRevenue", TOTAL_TYPE),
        T.StructField("MostPopularProductCategory", T.StringType()),
    ]
)

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


_NEEDS_QUOTES = r'(^\s|\s$|[,"\r\n])'


def _field(field: T.StructField) -> F.Column:
    """One CSV field: quoted when needed, empty and unquoted when null."""
    value = F.col(field.name).cast("string")
    if isinstance(field.dataType, T.StringType):
        quoted = F.concat(F.lit('"'), F.regexp_replace(value, '"', '""'), F.lit('"'))
        value = F.when((value == "") | value.rlike(_NEEDS_QUOTES), quoted).otherwise(value)
    return F.coalesce(value, F.lit(""))


def write_report_csv(report: DataFrame, folder: str) -> None:
    """Write ``report`` into ``folder`` as CSV files, replacing earlier output.

    Lines are formatted with built-in expressions; a small per-partition
    step puts the header row at the top of every file, so each file can be
    read on its own.  (Spark's CSV writer does not quote values that only
    start or end with blanks, hence the explicit formatting.)
    """
    header = ",".join(f.name for f in report.schema.fields)
    lines = report.select(
        F.concat_ws(",", *[_field(f) for f in report.schema.fields]).alias("value")
    )

    def with_header(batches):
        import pandas as pd

        first = True
        for batch in batches:
            if first:
                yield pd.DataFrame({"value": [header]})
                first = False
            yield batch

    lines.mapInPandas(with_header, "value string").write.mode("overwrite").text(folder)
    spark = report.sparkSession
    if spark.read.text(folder).isEmpty():  # no rows, so no file has begun with the header yet
        spark.createDataFrame([(header,)], "value string").coalesce(1).write.mode("append").text(folder)


def read_report_csv(spark: SparkSession, folder: str, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Read an exported report back with the report's column types."""
    reader = spark.read.schema(schema)
    for key, value in _CSV_OPTIONS.items():
        reader = reader.option(key, value)
    # An empty unquoted field is a null and a quoted empty field an empty
    # string: the parser hands back ``nullValue`` for the former, so a marker
    # that cannot occur in the text keeps the two apart.
    return (
        reader.option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .csv(folder)
    )


_NULL_MARKER = "\u0000null\u0000"
