"""Exact counts and summaries of points that need little memory and few shuffles."""

from telemetra.operators.points import drop_copies
from telemetra.operators.points import count_points


def test_points_are_counted_once_in_rows_per_frame(spark, capsys):
    ids = [(1, 0), (1, 0), (1, 63), (1, 64), (2, 0), (2, -1), (None, 5), (3, None)]
    pts = spark.createDataFrame([("a", *i) for i in ids] + [("b", None, 1)], "name string, frame_id long, ordinal int")
    counted = count_points(pts, "name")
    assert {r.name: r.n_points for r in counted.collect()} == {"a": 5, "b": 0}
    counted.explain()
    assert "bit_or" in capsys.readouterr().out


def test_only_points_with_copies_are_shuffled_whole(spark, capsys):
    rows = [(i, j, f"t{i}") for i in range(40) for j in range(3)] + [(7, 1, "t7"), (7, 1, "t7"), (None, 1, "x"), (None, 1, "x"), (5, None, "y")]
    pts = spark.createDataFrame(rows, "frame_id long, ordinal int, info_value string")
    once = drop_copies(pts)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, pts.dropDuplicates(["frame_id", "ordinal"]).collect()))
    once.explain()
    assert "BroadcastHashJoin" in (plan := capsys.readouterr().out) and "SortMergeJoin" not in plan
