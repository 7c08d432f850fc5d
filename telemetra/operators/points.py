"""Building blocks over the long `points` table.

Most device tables and charts are one of four shapes: latest value of several
metrics per group, a time-bucket aggregate, the distinct texts of an info
metric, or an entity stitch of numbers and texts. Each is one `groupBy` with
conditional aggregates, so a panel scans the points table once, whatever the
number of metrics it shows.

Scale notes
- Filters on metric, node, path and time are applied before anything else,
  so they reach the Parquet scan as pushed filters.
- `latest` uses `max_by` over the (ts, frame_id, ordinal) order. It is
  insensitive to repeated rows, so it needs no de-duplication shuffle and
  keeps partial (map-side) aggregation.
- Means and counts must count a repeated point once; they de-duplicate on
  (frame_id, ordinal) after filtering. That hash shuffle spreads evenly
  because frame ids are unique per message, even when one switch sends a
  large share of all points.
- Top-n series selection ranks per-series totals with a bounded
  `orderBy().limit(n)` (per-partition top-k, then a merge) and joins back
  the n names with a broadcast semi join: n rows, a proven size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.exprs import (key_value, latest_of, matches_any,
                                       nan_to_null, time_bucket)
from telemetra.session import stage

POINT_KEY = ["frame_id", "ordinal"]


def distinct_points(pts: DataFrame) -> DataFrame:
    """Count a point once when its (frame_id, ordinal) row was stored twice."""
    return pts.dropDuplicates(POINT_KEY)


def drop_copies(pts: DataFrame) -> DataFrame:
    """`distinct_points` for whole rows, of which few have copies: only those are shuffled.

    The frames with copies are found on the points' keys alone and stored with `stage`, so
    that Spark knows the size of that table and broadcasts it only if it is small. Points
    without a key are treated like those with copies.
    """
    copied = stage(pts.where("frame_id is not null and ordinal is not null").groupBy(*POINT_KEY).count().where("count > 1")
                   .select(F.col("frame_id").alias("_frame")).distinct(), "copied")
    twice = F.col("frame_id") == F.col("_frame")
    known = pts.where("frame_id is not null and ordinal is not null")
    again = known.join(copied, twice, "left_semi").unionByName(pts.where("frame_id is null or ordinal is null"))
    return known.join(copied, twice, "left_anti").unionByName(distinct_points(again))


def count_points(pts: DataFrame, *by: str) -> DataFrame:
    """Number of distinct points per group, as `n_points`.

    Up to 64 neighbouring ordinals of a frame become one row with a bit for each,
    so the rows that are grouped follow the frames and not their points.
    """
    bit = F.when(F.col("frame_id").isNotNull(), F.expr("shiftleft(1L, int(pmod(ordinal, 64)))"))
    marks = pts.groupBy(*by, "frame_id", F.floor(F.col("ordinal") / 64).alias("_at")).agg(F.bit_or(bit).alias("_bits"))
    return marks.groupBy(*by).agg(F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0)).alias("n_points"))


def restrict(pts: DataFrame, metrics: str | Iterable[str] | None = None,
             node: str | Iterable[str] | None = None,
             path: str | Iterable[str] | None = None,
             dims: Mapping[str, str | Iterable[str]] | None = None,
             start=None, end=None) -> DataFrame:
    """Point selection: wildcard patterns per column, key patterns, [start, end)."""
    conds: list[Column] = []
    for column, pats in (("metric_name", metrics), ("node_id", node), ("encoding_path", path)):
        cond = matches_any(column, pats)
        if cond is not None:
            conds.append(cond)
    for key, pats in (dims or {}).items():
        cond = matches_any(key_value(key), pats)
        if cond is not None:
            conds.append(F.coalesce(cond, F.lit(False)))
    if start is not None:
        conds.append(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        conds.append(F.col("ts") < F.lit(end).cast("timestamp"))
    for cond in conds:
        pts = pts.filter(cond)
    return pts


def with_key_columns(pts: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Add one column per keys entry (output column -> key name)."""
    return pts.withColumns({out: key_value(name) for out, name in keys.items()})


def latest_values(pts: DataFrame, metrics: Sequence[str], by: Sequence[str | Column],
                  names: Sequence[str] | None = None, value: str = "value") -> DataFrame:
    """per group, the value of each metric's latest row; metrics are independent."""
    names = names or [f"m_{i + 1}" for i in range(len(metrics))]
    aggs = [latest_of(value, F.col("metric_name") == m).alias(n) for m, n in zip(metrics, names)]
    return pts.filter(F.col("metric_name").isin(list(metrics))).groupBy(*by).agg(*aggs)


def bucket_means(pts: DataFrame, metrics: Sequence[str], by: Sequence[str | Column],
                 seconds: int = 300, names: Sequence[str] | None = None) -> DataFrame:
    """per bucket and group, the mean of each metric, NaN as missing."""
    names = names or [f"m_{i + 1}" for i in range(len(metrics))]
    pts = distinct_points(pts.filter(F.col("metric_name").isin(list(metrics))))
    pts = pts.withColumn("bucket", time_bucket("ts", seconds)).withColumn("v", nan_to_null("value"))
    aggs = [F.avg(F.when(F.col("metric_name") == m, F.col("v"))).alias(n)
            for m, n in zip(metrics, names)]
    return pts.groupBy("bucket", *by).agg(*aggs)


def top_names(df: DataFrame, name: str, measure: str | Column, n: int) -> DataFrame:
    """The n values of `name` with the largest total of `measure`, ties by name."""
    totals = df.groupBy(name).agg(F.sum(measure).alias("_total"))
    return (totals.orderBy(F.col("_total").desc_nulls_last(), F.col(name).asc())
            .limit(n).select(name))


def keep_top(df: DataFrame, name: str, measure: str | Column, n: int) -> DataFrame:
    """keep the rows of the top-n series (broadcast semi join of n names)."""
    return df.join(F.broadcast(top_names(df, name, measure, n)), on=name, how="left_semi")


def distinct_texts(metric: str) -> Column:
    """Sorted distinct non-null info texts of one metric; null when it has none."""
    s = F.array_sort(F.collect_set(F.when(F.col("metric_name") == metric, F.col("info_value"))))
    return F.when(F.size(s) > 0, s)


def stitch(pts: DataFrame, numeric: Sequence[str], info: Sequence[str],
           by: Sequence[str | Column]) -> DataFrame:
    """latest numbers and all observed texts of one entity on one row."""
    aggs = [latest_of("value", F.col("metric_name") == m).alias(f"n_{i + 1}")
            for i, m in enumerate(numeric)]
    aggs += [distinct_texts(m).alias(f"s_{i + 1}") for i, m in enumerate(info)]
    return (pts.filter(F.col("metric_name").isin(list(numeric) + list(info)))
            .groupBy(*by).agg(*aggs))


def or_placeholder(df: DataFrame, **values: object) -> DataFrame:
    """`df`, or one row of `values` (other columns null) when it has no rows."""
    row = df.agg(F.count("*").alias("_n")).where("_n = 0").select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in df.schema])
    return df.unionByName(row)
