"""Late-shipment alerts: equal to SQL over the orders so far, once each, across restarts."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from zipledger.plans.sql import oracle_statements
from zipledger.streaming.shipments import alert_log, late_shipment_alerts, late_shipment_query

from .conftest import as_bag, rows_of, sample


@pytest.fixture
def orders(spark):
    """Sample orders, of which every tenth is made to ship nine days after its date."""
    late = F.expr("sales_order_id % 10 = 0 and ship_date is not null")
    table = spark.read.parquet(os.path.join(sample("odd"), "order_header.parquet"))
    return table.withColumn("ship_date", F.when(late, F.expr("order_date + interval 9 days")).otherwise(F.col("ship_date")))


def expected(root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_header AS SELECT * FROM read_parquet('{root}/order_header.parquet/*.parquet')")
    return as_bag(con.sql(oracle_statements()["late_shipment_alerts"]).fetchall())


@pytest.mark.parametrize("first", ["sales_order_id % 3 = 0", "order_date < '2024-01-01'", "order_date >= '2024-01-01'"])
def test_alerts_equal_sql_however_orders_arrive(spark, scratch_dir, orders, first):
    root = os.path.join(scratch_dir, "tables")
    found = []
    for part in (orders.where(first), orders.where(f"not ({first})"), orders.limit(0)):
        part.write.mode("append").parquet(os.path.join(root, "order_header.parquet"))
        found.append(as_bag(rows_of(late_shipment_alerts(spark, root))))
        assert found[-1] == expected(root)
    assert 0 < len(found[0]) < len(found[1]) == len(found[2])


def test_a_repeated_batch_neither_loses_nor_repeats_alerts(spark, scratch_dir, orders):
    root, progress, output = (os.path.join(scratch_dir, name) for name in ("tables", "progress", "output"))
    for part in (orders.where("sales_order_id % 2 = 0"), orders.where("sales_order_id % 2 = 1")):
        part.write.mode("append").parquet(os.path.join(root, "order_header.parquet"))
        late_shipment_query(spark, root, checkpoint=progress, output=output)
    # As if the run had stopped after writing its last batch, before Spark noted it as done.
    commits = os.path.join(progress, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    late_shipment_query(spark, root, checkpoint=progress, output=output)
    log = alert_log(spark, output)
    assert len(log.complete()) == last + 2
    assert as_bag(rows_of(log.read())) == expected(root)
