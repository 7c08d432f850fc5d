"""Pipeline health from the receiver's event log: failures, latency, connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.running import in_ranges, running_sums
from telemetra.sources.tables import receiver_log

# Upper bounds (ms) of the processing-time histogram; a last bucket holds the rest.
LATENCY_BOUNDS_MS = (0.1, 0.5, 1.0, 5.0, 10.0, 50.0, 100.0, 500.0, 1000.0)


def failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped messages by reason and receiver errors by type and code."""
    log = receiver_log(spark, folder).filter(F.col("event").isin("dropped", "error"))
    dropped = F.col("event") == "dropped"
    null = F.lit(None).cast("string")
    return (log.select(F.col("event").alias("kind"),
                       F.when(dropped, F.col("reason")).otherwise(null).alias("reason"),
                       F.when(~dropped, F.col("error_type")).otherwise(null).alias("error_type"),
                       F.when(~dropped, F.col("error_code")).otherwise(null).alias("error_code"))
            .groupBy("kind", "reason", "error_type", "error_code").agg(F.count("*").alias("n")))


FAILURE_COUNTS_SQL = """
SELECT event AS kind, CASE WHEN event = 'dropped' THEN reason END AS reason,
       CASE WHEN event = 'error' THEN error_type END AS error_type,
       CASE WHEN event = 'error' THEN error_code END AS error_code, count(*) AS n
FROM receiver_log WHERE event IN ('dropped', 'error') GROUP BY 1, 2, 3, 4
"""


def latency_histogram(spark: SparkSession, folder: str,
                      bounds: tuple[float, ...] = LATENCY_BOUNDS_MS) -> DataFrame:
    """Processing-time histogram; every bucket appears, empty ones with n = 0."""
    log = receiver_log(spark, folder).filter((F.col("event") == "processed")
                                             & F.col("duration_ms").isNotNull())
    cut = F.when(F.col("duration_ms") >= 0, F.floor("duration_ms")).otherwise(F.ceil("duration_ms"))
    log = log.withColumn("cut", cut.cast("double"))
    idx = F.lit(len(bounds))
    for i, b in reversed(list(enumerate(bounds))):
        idx = F.when(F.col("cut") <= b, F.lit(i)).otherwise(idx)
    counts = log.groupBy(idx.alias("idx")).agg(F.count("*").alias("n"), F.sum("cut").alias("total_ms"))
    edges = F.array(*[F.lit(float(b)) for b in bounds], F.lit(None).cast("double"))
    spark_bounds = spark.range(len(bounds) + 1).select(
        F.col("id").cast("int").alias("idx"), F.element_at(edges, F.col("id").cast("int") + 1).alias("le"))
    out = spark_bounds.join(counts, "idx", "left")
    return (out.select("idx", "le", F.coalesce("n", F.lit(0)).alias("n"),
                       F.coalesce("total_ms", F.lit(0.0)).alias("total_ms"))
            .orderBy("idx").drop("idx"))


LATENCY_HISTOGRAM_SQL = """
WITH b AS (SELECT * FROM (VALUES (0, 0.1), (1, 0.5), (2, 1.0), (3, 5.0), (4, 10.0), (5, 50.0), (6, 100.0),
                                 (7, 500.0), (8, 1000.0), (9, NULL)) t(idx, le)),
d AS (SELECT trunc(duration_ms) AS cut FROM receiver_log WHERE event = 'processed' AND duration_ms IS NOT NULL),
x AS (SELECT cut, coalesce((SELECT min(idx) FROM b WHERE b.le >= d.cut), 9) AS idx FROM d)
SELECT CAST(b.le AS DOUBLE) AS le, count(x.cut) AS n, coalesce(sum(x.cut), 0)::DOUBLE AS total_ms
FROM b LEFT JOIN x ON b.idx = x.idx GROUP BY b.idx, b.le ORDER BY b.idx
"""


def active_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of open connections per client and overall after each open or close.

    Order is (ts, peer, close before open). The overall count and the row
    number are running sums in that order; the per-client count then runs in
    row-number order, so ties resolve the same way in both.
    """
    log = receiver_log(spark, folder).filter(F.col("event").isin("open", "close"))
    log = log.withColumns({"d": F.when(F.col("event") == "open", 1).otherwise(-1).cast("long"),
                           "evr": F.when(F.col("event") == "close", 0).otherwise(1)})
    order = ["ts", "peer", "evr"]
    total = running_sums(in_ranges(log, order), {"seq": F.lit(1).cast("long"), "active_total": F.col("d")},
                         order, F.col("range"))
    per_peer = running_sums(total, {"active_peer": F.col("d")}, ["seq"], F.col("range"), by=["peer"])
    return per_peer.select("seq", "ts", "peer", "event", "active_peer", "active_total")


ACTIVE_CONNECTIONS_SQL = """
WITH l AS (SELECT ts, peer, event, CASE WHEN event = 'open' THEN 1 ELSE -1 END AS d,
                  row_number() OVER (ORDER BY ts, peer, CASE WHEN event = 'close' THEN 0 ELSE 1 END) AS seq
           FROM receiver_log WHERE event IN ('open', 'close'))
SELECT seq, ts, peer, event,
       sum(d) OVER (PARTITION BY peer ORDER BY seq ROWS UNBOUNDED PRECEDING) AS active_peer,
       sum(d) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS active_total
FROM l
"""
