"""Places and running totals over groups that span several tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmine.operators.ordering import numbered, running_totals


def test_places_have_no_gaps(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 2).alias("k"), (F.col("id") * 7919 % 5000).alias("v"))
    got = sorted(numbered(rows, ["k"], [F.col("v")], "at").collect(), key=lambda r: (r["k"] is None, r["k"], r["v"]))
    seen = {}
    for row in got:
        seen[row["k"]] = seen.get(row["k"], 0) + 1
        assert row["at"] == seen[row["k"]]
    assert sum(seen.values()) == 5000


def test_one_group_and_other_totals(spark):
    rows = spark.range(1000).withColumn("x", F.xxhash64("id"))
    got = running_totals(rows, [], [F.col("id")], {"all": F.col("x")}, F.bit_xor, Column.bitwiseXOR).orderBy("id").collect()
    total = 0
    for row in got:
        total ^= row["x"]
        assert row["all"] == total


def test_no_rows(spark):
    assert numbered(spark.range(0), [], [F.col("id")], "at").collect() == []
