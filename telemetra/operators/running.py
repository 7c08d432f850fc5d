"""Running sums over an ordered table without funnelling it through one task.

A plain `sum().over(Window.orderBy(...))` with no partition moves every row
to a single task. Here rows are first cut into chunks that are monotone in
the ordering (for example the hour of the event time). Each chunk computes
its local running sums in parallel; a small table of chunk totals gives
each chunk the sum of all earlier chunks, and a join adds that offset.
The totals table has one row per (group, chunk), so its size depends on the
time range, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import stage


def running_sums(df: DataFrame, values: Mapping[str, Column], order: Sequence[str | Column],
                 chunk: Column, by: Sequence[str] = ()) -> DataFrame:
    """Add one running-sum column per entry of `values`, within `by` groups, in `order`.

    `chunk` must never decrease along `order` inside a group.
    """
    df = df.withColumn("_chunk", chunk).withColumns({f"_v_{k}": v for k, v in values.items()})
    local = Window.partitionBy(*by, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns({f"_l_{k}": F.sum(f"_v_{k}").over(local) for k in values})
    totals = df.groupBy(*by, "_chunk").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_chunk", *[
        F.coalesce(F.sum(f"_t_{k}").over(earlier), F.lit(0)).alias(f"_o_{k}") for k in values])
    out = df.join(offsets, [*by, "_chunk"])
    out = out.withColumns({k: F.col(f"_l_{k}") + F.col(f"_o_{k}") for k in values})
    return out.drop("_chunk", *[f"_{p}_{k}" for p in "vlo" for k in values])


def in_ranges(df: DataFrame, order: Sequence[str], chunk: str = "range") -> DataFrame:
    """Add a `chunk` column for `running_sums` in `order`, with about as many rows in each.

    Unlike a chunk taken from the data, such as an hour, none grows with a busy time
    or with many equal rows. The rows are stored, so that they keep their chunks.
    """
    return stage(df.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(*order, "_copy")
                 .withColumn(chunk, F.spark_partition_id()).drop("_copy"), "ranges")
