"""Counter rates, increments, threshold and state alerts, state timelines, ACL audit.

Rules come from the `alert_rules` table. It is joined, never collected: Spark
broadcasts it when its measured size is under the broadcast threshold and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.exprs import CONTENT, key_value, latest_of, time_bucket
from telemetra.operators.points import distinct_points
from telemetra.operators.series import (SERIES, deal_out, drop_repeats, with_deltas, with_previous_state,
                                        with_series)
from telemetra.sources.tables import alert_rules, points

C = CONTENT


def _counters(pts: DataFrame) -> DataFrame:
    """Points once, NaN dropped, with the series' keys text."""
    return drop_repeats(deal_out(with_series(pts.filter(~F.isnan("value"))), "value"))


def counter_rate(spark: SparkSession, folder: str, span_s: int = 60) -> DataFrame:
    """Per-second rate of every counter series, averaged per bucket of the later point."""
    pts = _counters(points(spark, folder).filter(F.col("kind") == "sum"))
    d = with_deltas(pts).filter(F.col("rate").isNotNull())
    d = d.withColumn("bucket", time_bucket("ts", span_s))
    return d.groupBy(*SERIES, "bucket").agg(F.avg("rate").alias("rate"), F.count("rate").alias("n"))


_KEYS_TEXT_SQL = "array_to_string(list_transform(list_sort(keys), lambda k: k.key || '=' || k.value), ',')"

COUNTER_RATE_SQL = f"""
WITH p AS (SELECT DISTINCT ON (frame_id, ordinal) *, {_KEYS_TEXT_SQL} AS keys_text FROM metric_points
           WHERE kind = 'sum' AND lower(value::VARCHAR) <> 'nan'),
l AS (SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS pts FROM p
      WINDOW w AS (PARTITION BY node_id, encoding_path, metric_name, keys_text ORDER BY ts, frame_id, ordinal)),
r AS (SELECT *, (CASE WHEN value >= pv THEN value - pv ELSE value END)
                / ((epoch_us(ts) - epoch_us(pts)) / 1e6) AS rate
      FROM l WHERE pv IS NOT NULL AND epoch_us(ts) > epoch_us(pts))
SELECT node_id, encoding_path, metric_name, keys_text,
       make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS bucket, avg(rate) AS rate, count(rate) AS n
FROM r GROUP BY 1, 2, 3, 4, 5
"""

INCREMENT_METRICS = (C + "stp-detail.topology-changes", C + "statistics.in-errors",
                     C + "statistics.out-errors")


def counter_increments(spark: SparkSession, folder: str,
                       metrics: Sequence[str] = INCREMENT_METRICS) -> DataFrame:
    """Points where a watched counter went up, with the previous point's time."""
    pts = _counters(points(spark, folder).filter(F.col("metric_name").isin(list(metrics))))
    d = with_deltas(pts).filter(F.col("delta") > 0)
    return d.select("node_id", "metric_name", "keys_text", "ts", "prev_ts", "delta")


COUNTER_INCREMENTS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (frame_id, ordinal) *, {_KEYS_TEXT_SQL} AS keys_text FROM metric_points
           WHERE metric_name IN ('net.content.stp-detail.topology-changes', 'net.content.statistics.in-errors',
                                 'net.content.statistics.out-errors') AND lower(value::VARCHAR) <> 'nan'),
l AS (SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS prev_ts FROM p
      WINDOW w AS (PARTITION BY node_id, encoding_path, metric_name, keys_text ORDER BY ts, frame_id, ordinal)),
d AS (SELECT *, CASE WHEN value >= pv THEN value - pv ELSE value END AS delta FROM l WHERE pv IS NOT NULL)
SELECT node_id, metric_name, keys_text, ts, prev_ts, delta FROM d WHERE delta > 0
"""


def _latest_per_series(pts: DataFrame, value: str) -> DataFrame:
    return with_series(pts).groupBy(*SERIES).agg(latest_of(value).alias(value), F.max("ts").alias("ts"))


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose latest value breaks a threshold rule (>, >=, <); NaN never does."""
    rules = alert_rules(spark, folder).filter(
        F.col("threshold").isNotNull() & F.col("comparison").isin(">", ">=", "<"))
    pts = points(spark, folder).join(rules.select("metric_name").distinct(), "metric_name", "left_semi")
    latest = _latest_per_series(pts, "value")
    hit = latest.join(rules.select("rule_id", "metric_name", "comparison", "threshold", "severity"),
                      "metric_name")
    v, t, c = F.col("value"), F.col("threshold"), F.col("comparison")
    broken = (F.when(c == ">", v > t).when(c == ">=", v >= t).when(c == "<", v < t))
    hit = hit.filter(~F.isnan(v) & F.coalesce(broken, F.lit(False)))
    return hit.select("rule_id", "severity", "node_id", "metric_name", "keys_text", "ts", "value",
                      "threshold")


THRESHOLD_ALERTS_SQL = f"""
WITH r AS (SELECT * FROM alert_rules WHERE threshold IS NOT NULL AND comparison IN ('>', '>=', '<')),
l AS (SELECT node_id, encoding_path, metric_name, {_KEYS_TEXT_SQL} AS keys_text,
             arg_max(value, (ts, frame_id, ordinal)) AS value, max(ts) AS ts
      FROM metric_points WHERE metric_name IN (SELECT metric_name FROM r) GROUP BY 1, 2, 3, 4)
SELECT r.rule_id, r.severity, l.node_id, l.metric_name, l.keys_text, l.ts, l.value, r.threshold
FROM l JOIN r ON l.metric_name = r.metric_name
WHERE lower(l.value::VARCHAR) <> 'nan'
  AND ((r.comparison = '>' AND l.value > r.threshold) OR (r.comparison = '>=' AND l.value >= r.threshold)
       OR (r.comparison = '<' AND l.value < r.threshold))
"""


def state_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose current state text does not fully match the rule's expected pattern."""
    rules = alert_rules(spark, folder).filter(
        (F.col("comparison") == "!=") & F.col("expected_pattern").isNotNull())
    pts = points(spark, folder).join(rules.select("metric_name").distinct(), "metric_name", "left_semi")
    latest = _latest_per_series(pts, "info_value").withColumnRenamed("info_value", "state")
    hit = latest.join(rules.select("rule_id", "metric_name", "expected_pattern", "severity"),
                      "metric_name")
    full = F.concat(F.lit("^(?:"), F.col("expected_pattern"), F.lit(")\\z"))
    hit = hit.filter(~F.coalesce(F.regexp(F.col("state"), full), F.lit(False)))
    return hit.select("rule_id", "severity", "node_id", "metric_name", "keys_text", "ts", "state")


STATE_ALERTS_SQL = f"""
WITH r AS (SELECT * FROM alert_rules WHERE comparison = '!=' AND expected_pattern IS NOT NULL),
l AS (SELECT node_id, encoding_path, metric_name, {_KEYS_TEXT_SQL} AS keys_text,
             arg_max(info_value, (ts, frame_id, ordinal)) AS state, max(ts) AS ts
      FROM metric_points WHERE metric_name IN (SELECT metric_name FROM r) GROUP BY 1, 2, 3, 4)
SELECT r.rule_id, r.severity, l.node_id, l.metric_name, l.keys_text, l.ts, l.state
FROM l JOIN r ON l.metric_name = r.metric_name
WHERE NOT coalesce(regexp_full_match(l.state, r.expected_pattern), false)
"""


def state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of an info metric's text within its series, in point order."""
    pts = drop_repeats(with_series(points(spark, folder).filter(F.col("metric_name").endswith("_info"))))
    d = with_previous_state(pts)
    d = d.filter((F.col("_n") > 1) & ~F.col("info_value").eqNullSafe(F.col("from_state")))
    return d.select("node_id", "metric_name", "keys_text", "ts", "from_state",
                    F.col("info_value").alias("to_state"))


STATE_TRANSITIONS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (frame_id, ordinal) *, {_KEYS_TEXT_SQL} AS keys_text FROM metric_points
           WHERE ends_with(metric_name, '_info')),
l AS (SELECT *, lag(info_value) OVER w AS from_state, row_number() OVER w AS n FROM p
      WINDOW w AS (PARTITION BY node_id, encoding_path, metric_name, keys_text ORDER BY ts, frame_id, ordinal))
SELECT node_id, metric_name, keys_text, ts, from_state, info_value AS to_state
FROM l WHERE n > 1 AND info_value IS DISTINCT FROM from_state
"""

ACL_COUNTER = C + "access-list-entries.access-list-entry.match-counter"


def acl_audit(spark: SparkSession, folder: str, n_top: int = 10) -> DataFrame:
    """Per ACL rule: hits, hit rate, largest counter, never-hit flag and top-n flag."""
    pts = distinct_points(points(spark, folder).filter(
        (F.col("metric_name") == ACL_COUNTER) & ~F.isnan("value")))
    pts = pts.withColumns({"acl": key_value("access-control-list-name"), "rule": key_value("rule-name")})
    key = ["node_id", "acl", "rule"]
    d = with_deltas(pts, key)
    per = d.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0.0)).alias("hits"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6).alias("span_s"),
        F.max("value").alias("max_counter"))
    per = per.withColumns({"rate": F.when(F.col("span_s") > 0, F.col("hits") / F.col("span_s")),
                           "never_hit": F.col("max_counter") == 0})
    top = (per.orderBy(F.col("hits").desc(), *[F.col(k).asc_nulls_last() for k in key])
           .limit(n_top).select(*[F.col(k).alias(f"_t_{k}") for k in key]))
    cond = [per[k].eqNullSafe(F.col(f"_t_{k}")) for k in key]
    out = per.join(F.broadcast(top), cond, "left").withColumn("top10", F.col("_t_node_id").isNotNull())
    return out.select("node_id", "acl", "rule", "hits", "rate", "max_counter", "never_hit", "top10")


ACL_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT ON (frame_id, ordinal) *,
             (list_filter(keys, lambda k: k.key = 'access-control-list-name'))[1].value AS acl,
             (list_filter(keys, lambda k: k.key = 'rule-name'))[1].value AS rule
           FROM metric_points
           WHERE metric_name = 'net.content.access-list-entries.access-list-entry.match-counter'
             AND lower(value::VARCHAR) <> 'nan'),
l AS (SELECT *, lag(value) OVER (PARTITION BY node_id, acl, rule ORDER BY ts, frame_id, ordinal) AS pv FROM p),
d AS (SELECT *, CASE WHEN pv IS NULL THEN NULL WHEN value >= pv THEN value - pv ELSE value END AS delta FROM l),
g AS (SELECT node_id, acl, rule, coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS hits,
             (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span_s, max(value) AS max_counter
      FROM d GROUP BY 1, 2, 3)
SELECT node_id, acl, rule, hits, CASE WHEN span_s > 0 THEN hits / span_s END AS rate, max_counter,
       max_counter = 0 AS never_hit,
       row_number() OVER (ORDER BY hits DESC, node_id, acl, rule) <= 10 AS top10
FROM g
"""
