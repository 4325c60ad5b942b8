"""Global order positions without a single-task window.

``row_number()`` over a window with no partition moves every row to one task.
Here the rows are range-partitioned by the sort key instead; each partition
numbers its own rows and adds the row count of all earlier partitions, which is
a small table of one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import cut_lineage, ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in the total order ``order`` (ties must already be broken)."""
    ensure_checkpoint_dir(df.sparkSession)
    # The checkpoint pins the partition numbers, which are used twice below.
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).transform(cut_lineage)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.withColumn("_i", F.row_number().over(within))
    out = numbered.join(offsets, "_part")
    return out.withColumn(name, (F.col("_off") + F.col("_i")).cast("int")).drop("_part", "_i", "_off")
