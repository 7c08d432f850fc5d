"""Packing documents into training sequences of a fixed number of tokens.

How pieces share sequences depends only on how many pieces there are of each
length, so the packing is planned on that histogram, which has at most one row
per length up to the capacity however large the corpus is. The plan first
applies Martello and Toth's dominance reduction: a set of one or two pieces
that provably does at least as well as any other set with the same largest
piece is fixed for good, and what is left is a smaller instance. Best fit in
decreasing order packs the rest. Pieces then take their places by their number
among the pieces of equal length, which is a distributed prefix sum.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tokens import token_pieces
from telemetra.operators.running import running_sums
from telemetra.session import stage

#: Pieces of one length that are numbered together in one task.
CHUNK_ROWS = 2_000


def _dominating_partner(counts: np.ndarray, size: int, room: int) -> int | None:
    """The largest piece to put beside one of `size`, if no other choice can do better.

    0 stands for none. Whatever else could stand in `room` must fit in the
    partner's place: then exchanging the two sets never costs a sequence.
    """
    left = counts[:room + 1].copy()
    if size <= room:
        left[size] -= 1
    sizes = np.flatnonzero(left > 0)
    if not len(sizes):
        return 0
    best = int(sizes[-1])
    if best == room:
        return best
    smallest = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    if len(smallest) < 2 or smallest[:2].sum() > room:
        return best
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    partner = np.searchsorted(sizes, room - sizes, side="right") - 1
    alone = (partner >= 0) & (sizes[partner] == sizes) & (left[sizes] < 2)
    partner = np.where(alone, partner - 1, partner)
    pairs = np.where(partner >= 0, sizes + sizes[np.maximum(partner, 0)], 0)
    return best if pairs.max() <= best else None


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths that share a sequence) and how many sequences have each.

    Every piece counted in `histogram` is in exactly one pattern.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        counts[length] += n
    plan: list[tuple[tuple[int, ...], int]] = []
    changed = True
    while changed:  # each reduction may let others follow
        changed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size]:
                other = _dominating_partner(counts, size, capacity - size)
                if other is None:
                    break
                n = int(counts[size] // 2 if other == size else
                        min(counts[size], counts[other]) if other else counts[size])
                plan.append(((size, other) if other else (size,), n))
                for part in plan[-1][0]:
                    counts[part] -= n
                changed = True
    return plan + _best_fit(counts, capacity)


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit by decreasing length, for all pieces of a length at once."""
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def put(pattern: tuple[int, ...], room: int, size: int, bins: int, n: int) -> int:
        """Fill up to `bins` sequences with pieces of `size`; returns the pieces placed."""
        each = room // size
        full = min(bins, n // each)
        if full:
            open_by_room[room - each * size].append((pattern + (size,) * each, full))
        rest = min(n - full * each, each) if full < bins else 0
        if rest:
            open_by_room[room - rest * size].append((pattern + (size,) * rest, 1))
        if bins > full + bool(rest):
            open_by_room[room].append((pattern, bins - full - bool(rest)))
        return full * each + rest

    for size in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[size])
        while n:
            room = min((r for r, group in open_by_room.items() if group and r >= size), default=None)
            if room is None:
                n -= put((), capacity, size, -(-n // (capacity // size)), n)
            else:
                pattern, bins = open_by_room[room].pop()
                n -= put(pattern, room, size, bins, n)
    return [x for group in open_by_room.values() for x in group]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length: rows of (first piece number, first sequence, offset), in piece order."""
    taken: dict[int, int] = defaultdict(int)
    rows: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    sequence = 0
    for pattern, n in plan:
        offset = 0
        for size in pattern:
            rows[size].append((taken[size], sequence, offset))
            taken[size] += n
            offset += size
        sequence += n
    return {size: np.array(x, dtype=np.int64) for size, x in rows.items()}


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a sequence_id and its offset there; sequences have no gaps.

    `pieces` has doc_id, piece and length (1 to `capacity`) and should be a stored
    table, as it is read twice; its other columns are kept. Repeated rows are
    pieces of their own. An empty table gives an empty result.
    """
    spark: SparkSession = pieces.sparkSession
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_packing(histogram, capacity))
    chunks = spark.createDataFrame(
        [(length, -(-n // CHUNK_ROWS)) for length, n in histogram.items()], "length long, _chunks long")
    mixed = F.xxhash64("doc_id", "piece")
    numbered = running_sums(
        pieces.join(F.broadcast(chunks), "length").withColumn("_mixed", mixed),
        {"_number": F.lit(1)}, ["_mixed", "doc_id", "piece"], F.pmod("_mixed", "_chunks"), by=["length"])
    numbered = numbered.select(*pieces.columns, "_number")
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(names.index("length")).to_numpy(zero_copy_only=False)
            number = batch.column(len(names) - 2).to_numpy(zero_copy_only=False) - 1
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for size in np.unique(length):
                at, slots = np.flatnonzero(length == size), places[int(size)]
                slot = slots[np.searchsorted(slots[:, 0], number[at], side="right") - 1]
                sequence[at], offset[at] = slot[:, 1] + number[at] - slot[:, 0], slot[:, 2]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=names)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{kept}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Pack whole documents; each piece keeps its token ids beside its place.

    Only documents of more than `capacity` tokens are cut. A null or empty text
    is a piece with just the end id.
    """
    return pack_pieces(stage(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces of at most 2048 tokens with their places and a checksum of their ids."""
    pieces = token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pack_pieces(stage(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))
