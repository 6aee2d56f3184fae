"""The streaming revenue job: restart, late rows and exactly-once results."""

import datetime as dt
from decimal import Decimal

from tillbook.streaming import monthly_revenue, run_monthly_revenue

SCHEMA = ("store_code string, sold_at timestamp_ntz, net_amount decimal(18,2), return_amount decimal(18,2),"
          " cost decimal(18,2)")


def _rows(*rows):
    return [(s, t, Decimal(n), Decimal(r), Decimal(c) if c is not None else None) for s, t, n, r, c in rows]


def test_restart_and_late_rows(spark, scratch):
    src, ckpt, out = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    first = _rows(("7 ", dt.datetime(2024, 1, 5), "100.00", "10.00", "50.00"),
                  ("7", dt.datetime(2024, 2, 5), "20.00", "0.00", None),
                  ("8", dt.datetime(2018, 12, 31), "999.00", "0.00", "1.00"))
    late = _rows(("7", dt.datetime(2024, 1, 20), "5.00", "0.00", "2.00"))
    df1 = spark.createDataFrame(first, SCHEMA)
    df1.write.parquet(f"{src}/part=1")
    schema = df1.schema
    run_monthly_revenue(spark, src, schema, ckpt, out, files_per_batch=1)
    # A second run with no new files changes nothing.
    run_monthly_revenue(spark, src, schema, ckpt, out, files_per_batch=1)
    spark.createDataFrame(late, SCHEMA).write.parquet(f"{src}/part=2")
    result = run_monthly_revenue(spark, src, schema, ckpt, out, files_per_batch=1)
    got = {(r.month, r.store_code): (r.revenue, r.cogs) for r in result.collect()}
    assert got == {(dt.date(2024, 1, 1), "7"): (Decimal("95.00"), Decimal("52.00")),
                   (dt.date(2024, 2, 1), "7"): (Decimal("20.00"), None)}
    batch = monthly_revenue(spark.createDataFrame(first + late, SCHEMA))
    assert sorted(batch.collect()) == sorted(result.collect())
