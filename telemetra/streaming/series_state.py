"""Streams that keep state for each series or switch, and correct what late points change.

`applyInPandasWithState` holds the state in the query's checkpoint. What changes is
written to a log with one folder per micro-batch, so a batch that runs again after a
failure replaces its own rows. A reader takes the newest row for each key.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from telemetra.functions.exprs import keys_text
from telemetra.operators.series import SERIES
from telemetra.session import fresh_folder
from telemetra.sources.tables import DEVICES, POINTS, table_path
from telemetra.streaming.live import points_schema, read_points_stream

Update = Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]
_DAY_US = 86_400_000_000


def _log_changes(stream: DataFrame, keys: Sequence[str], update: Update, columns: str, state: str, out: str, checkpoint: str) -> None:
    """Process what the stream has, writing the rows of `update` with the number of their micro-batch."""
    changes = stream.groupBy(*keys).applyInPandasWithState(update, columns, state, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    (changes.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


# ------------------------------------------------------------ state transitions

_CHANGE = "ts_us long, frame_id long, ordinal int, from_state string, to_state string, changed boolean"
_SERIES_COLUMNS = "node_id string, encoding_path string, metric_name string, keys_text string"


def _transitions(keep_days: int) -> Update:
    """Changes of a series' text, for points that are new or have a new predecessor."""
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cut, known = False, {}
        if state.exists:
            cut, *stored, texts = state.get
            known = dict(zip(zip(*stored), texts))
        oldest = min(known) if cut else None
        new = {}
        for frame in frames:
            for *at, text in frame[["ts_us", "frame_id", "ordinal", "info_value"]].itertuples(index=False, name=None):
                if tuple(at) not in known and (oldest is None or tuple(at) > oldest):
                    new[tuple(at)] = None if pd.isna(text) else text
        if not new:
            return
        before = dict(zip(sorted(known)[1:], sorted(known)))
        every, rows = known | new, []
        order = sorted(every)
        for last, at in zip([None, *order], order):
            if at in new or last in new:
                changed = last is not None and every[last] != every[at]
                was = at in before and known[before[at]] != known[at]
                if changed or was:
                    rows.append((*key, *at, every.get(last), every[at], changed))
        # the last point before the kept days stays, as the predecessor of those that follow
        first = max(0, bisect_left(order, (order[-1][0] - keep_days * _DAY_US,)) - 1)
        kept = order[first:]
        state.update((cut or first > 0, *map(list, zip(*kept)), [every[at] for at in kept]))
        if rows:
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in f"{_SERIES_COLUMNS}, {_CHANGE}".split(", ")])

    return update


def run_state_transitions(spark: SparkSession, source: str, out: str, checkpoint: str, schema, keep_days: int = 3,
                          max_files_per_trigger: int | None = None) -> None:
    """Bring the log of state transitions at `out` up to date with the points at `source`.

    A late point corrects the transitions on both sides of it. Points that are more
    than `keep_days` older than the newest of their series no longer count.
    """
    points = read_points_stream(spark, source, schema, max_files_per_trigger).where(F.col("metric_name").endswith("_info")).select(
        "node_id", "encoding_path", "metric_name", keys_text().alias("keys_text"), F.unix_micros("ts").alias("ts_us"), "frame_id", "ordinal", "info_value")
    _log_changes(points, SERIES, _transitions(keep_days), f"{_SERIES_COLUMNS}, {_CHANGE}",
                 "cut boolean, ts_us array<long>, frame_id array<long>, ordinal array<int>, info_value array<string>", out, checkpoint)


def read_state_transitions(spark: SparkSession, out: str) -> DataFrame:
    """Every change of a series' text as it stands after all points so far."""
    newest = F.max_by(F.struct("from_state", "to_state", "changed"), "batch").alias("x")
    return (spark.read.parquet(out).groupBy(*SERIES, "ts_us", "frame_id", "ordinal").agg(newest).where("x.changed")
            .select("node_id", "metric_name", "keys_text", F.timestamp_micros("ts_us").alias("ts"), "x.from_state", "x.to_state"))


def live_state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline of state text changes per series, from the streaming job over the stored points."""
    out = fresh_folder(spark, "state-transitions")
    run_state_transitions(spark, table_path(folder, POINTS), out, out + "-ckpt", points_schema(spark, folder))
    return read_state_transitions(spark, out)


# ------------------------------------------------------------ silent switches

def _silences(limit_us: int) -> Update:
    """The silences of a switch between its first and last point.

    They and both ends are all that a point can change, however late it comes: it
    splits the silence that it falls into, or extends the time that is covered.
    """
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last, begins, ends = state.get if state.exists else (None, None, [], [])
        begins, ends = list(begins), list(ends)
        times = sorted({int(t) for frame in frames for t in frame["ts_us"].unique()})
        was = first, last, tuple(begins)
        for t in times:
            if first is None:
                first = last = t
            elif t < first:
                at, parts, first = 0, [(t, first)], t
            elif t > last:
                at, parts, last = len(begins), [(last, t)], t
            else:
                at = bisect_left(ends, t)
                if at == len(begins) or not begins[at] < t < ends[at]:
                    continue
                parts = [(begins[at], t), (t, ends[at])]
                del begins[at], ends[at]
            if first != last:
                long = [(a, b) for a, b in parts if b - a > limit_us]
                begins[at:at], ends[at:at] = [a for a, _ in long], [b for _, b in long]
        if (first, last, tuple(begins)) != was:
            state.update((first, last, begins, ends))
            yield pd.DataFrame({"node_id": [key[0]], "last_us": [last], "begins": [begins], "ends": [ends]})

    return update


def run_switch_outages(spark: SparkSession, sources: Sequence[str], out: str, checkpoint: str, schema, minutes: float = 10,
                       max_files_per_trigger: int | None = None) -> None:
    """Bring the log of silences at `out` up to date with the points of all sources."""
    streams = [read_points_stream(spark, s, schema, max_files_per_trigger).select("node_id", F.unix_micros("ts").alias("ts_us")) for s in sources]
    every = streams[0]
    for stream in streams[1:]:
        every = every.unionByName(stream)
    _log_changes(every, ["node_id"], _silences(int(minutes * 60_000_000)), "node_id string, last_us long, begins array<long>, ends array<long>",
                 "first_us long, last_us long, begins array<long>, ends array<long>", out, checkpoint)


def read_switch_outages(spark: SparkSession, out: str, minutes: float = 10) -> DataFrame:
    """Every silence longer than `minutes`; one that lasts has no end yet and counts up to the newest point of all switches."""
    now = spark.read.parquet(out).groupBy("node_id").agg(F.max_by(F.struct("last_us", "begins", "ends"), "batch").alias("x")).select("node_id", "x.*")
    newest = now.agg(F.max("last_us").alias("_newest"))
    over = now.select("node_id", F.explode(F.arrays_zip("begins", "ends")).alias("s")).select(
        "node_id", F.col("s.begins").alias("a"), F.col("s.ends").alias("b"), F.col("s.ends").alias("until"))
    lasting = now.crossJoin(F.broadcast(newest)).where(F.col("_newest") - F.col("last_us") > minutes * 60_000_000).select(
        "node_id", F.col("last_us").alias("a"), F.lit(None).cast("long").alias("b"), F.col("_newest").alias("until"))
    return over.unionByName(lasting).select(
        "node_id", F.timestamp_micros("a").alias("silent_from"), F.timestamp_micros("b").alias("silent_until"),
        ((F.col("until") - F.col("a")) / 1e6).alias("silent_s"))


def switch_outages(spark: SparkSession, folder: str, minutes: float = 10) -> DataFrame:
    """Every time a switch sent no point for longer than `minutes`, from the streaming job over both tables of points."""
    out = fresh_folder(spark, "switch-outages")
    run_switch_outages(spark, [table_path(folder, POINTS), table_path(folder, DEVICES)], out, out + "-ckpt", points_schema(spark, folder), minutes)
    return read_switch_outages(spark, out, minutes)


SWITCH_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT node_id, ts FROM (SELECT node_id, ts FROM metric_points UNION ALL SELECT node_id, ts FROM device_points)),
g AS (SELECT node_id, ts, lead(ts) OVER (PARTITION BY node_id ORDER BY ts) AS until, max(ts) OVER () AS newest FROM t)
SELECT node_id, ts AS silent_from, until AS silent_until, (epoch_us(coalesce(until, newest)) - epoch_us(ts)) / 1e6 AS silent_s
FROM g WHERE epoch_us(coalesce(until, newest)) - epoch_us(ts) > 600000000
"""
