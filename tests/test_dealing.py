"""Keys and their values are dealt to tasks so that keys stay whole, busy ones aside."""

from pyspark.sql import functions as F

from starlens.operators.measures import dealt_in_order


def test_only_busy_keys_are_shared_between_tasks(spark):
    # Made up for the test: 500 keys with 10 values each, and one with 5,000.
    few = spark.range(5_000).select((F.col("id") % 500 + 1).alias("k"), F.col("id").alias("v"))
    rows = few.unionByName(spark.range(5_000).select(F.lit(0).cast("long").alias("k"), F.col("id").alias("v")))
    tasks = dealt_in_order(rows, "k", "v", tasks=20).select("k", F.spark_partition_id().alias("task")).distinct()
    per_key = {r["k"]: r["count"] for r in tasks.groupBy("k").count().collect()}
    assert per_key.pop(0) > 5
    assert sum(per_key.values()) < len(per_key) + 20
