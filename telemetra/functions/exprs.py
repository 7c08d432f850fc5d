"""Column expressions shared by the queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_PREFIX = "net."
CONTENT = "net.content."


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point_order() -> Column:
    """Total order of points: (ts, frame_id, ordinal). "Latest" is its maximum."""
    return F.struct(F.col("ts"), F.col("frame_id"), F.col("ordinal"))


def latest_of(value: str | Column, when: Column | None = None) -> Column:
    """Value of the greatest-ordered row, optionally among rows where `when` holds.

    The ordering, not the value, is nulled on other rows, so a null value on
    the newest matching row is still returned as null.
    """
    order = point_order() if when is None else F.when(when, point_order())
    return F.max_by(col(value), order)


def key_value(name: str, keys: str = "keys") -> Column:
    """Text of the first keys entry called `name`, null when the row lacks it."""
    hits = F.filter(F.col(keys), lambda k: k["key"] == F.lit(name))
    return F.try_element_at(hits, F.lit(1))["value"]


def keys_text(keys: str = "keys") -> Column:
    """Canonical text of a key set: 'k=v' sorted by key (then value), joined by ','."""
    return F.array_join(
        F.transform(F.array_sort(F.col(keys)),
                    lambda k: F.concat(k["key"], F.lit("="), k["value"])),
        ",")


def pairs_text(m: Column, sep: str = ",") -> Column:
    """'k=v' pairs of a string map, sorted by key, joined by `sep`."""
    return F.array_join(
        F.transform(F.array_sort(F.map_entries(m)),
                    lambda e: F.concat(e["key"], F.lit("="), e["value"])),
        sep)


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Epoch-aligned bucket start of `ts` for a span of `seconds` (exact, in microseconds)."""
    span = seconds * 1_000_000
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(span)))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def wildcard_regex(pattern: str) -> str:
    """Java regex that matches the whole text of a '*'-wildcard pattern."""
    parts = pattern.split("*")
    quoted = [r"\Q" + p.replace(r"\E", r"\E\\E\Q") + r"\E" if p else "" for p in parts]
    return r"(?s)\A" + ".*".join(quoted) + r"\z"


def matches_any(c: str | Column, patterns: str | Iterable[str] | None) -> Column | None:
    """Whole-text wildcard match against several OR-ed patterns; None means match all.

    Patterns without '*' become an `isin`, which Parquet can push down.
    """
    if patterns is None:
        return None
    if isinstance(patterns, str):
        patterns = [patterns]
    patterns = list(patterns)
    exact = [p for p in patterns if "*" not in p]
    wild = [p for p in patterns if "*" in p]
    c = col(c)
    conds = []
    if exact:
        conds.append(c.isin(exact))
    for p in wild:
        if p.endswith("*") and p.count("*") == 1:
            conds.append(c.startswith(p[:-1]))
        else:
            conds.append(c.rlike(wildcard_regex(p)))
    if not conds:
        return F.lit(False)
    out = conds[0]
    for extra in conds[1:]:
        out = out | extra
    return out


def band(c: str | Column, breaks: tuple[float, float, float],
         labels: tuple[str, str, str, str] = ("ok", "elevated", "high", "critical")) -> Column:
    """Severity band; each band includes its lower bound. Null or NaN gives null."""
    c = col(c)
    lo, mid, hi = breaks
    return (F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
            .when(c >= hi, labels[3])
            .when(c >= mid, labels[2])
            .when(c >= lo, labels[1])
            .otherwise(labels[0]))


def module_of(path: str | Column, missing: str | None = None) -> Column:
    """Text before the first ':' of an encoding path; `missing` when there is none."""
    path = col(path)
    return F.when(path.contains(":"), F.substring_index(path, ":", 1)).otherwise(F.lit(missing))
