"""The JDBC reader against an in-memory Derby database inside Spark's own JVM (no server)."""

import pytest

from tillbook.sources import read_jdbc

URL = "jdbc:derby:memory:tillbook;create=true"
DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def test_partitioned_read_returns_every_row(spark):
    try:
        spark._jvm.java.lang.Class.forName(DRIVER)
    except Exception:
        pytest.skip("the embedded Derby driver is not on the class path")
    rows = [(i, f"code{i}") for i in range(1, 101)]
    df = spark.createDataFrame(rows, "id int, code string")
    df.write.format("jdbc").option("url", URL).option("dbtable", "codes").option("driver", DRIVER) \
        .mode("overwrite").save()
    back = read_jdbc(spark, URL, "codes", {"column": "id", "lower": 1, "upper": 100, "num_partitions": 4},
                     {"driver": DRIVER})
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == rows
