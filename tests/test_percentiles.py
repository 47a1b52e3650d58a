"""Nearest-rank percentiles against a plain sort, over sizes of every magnitude."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from logsmith.operators.stats import nearest_rank_percentiles


def test_percentiles_are_the_sizes_at_their_ranks(spark):
    rng = random.Random(2)
    rows = [(day, rng.choice([0, 1, 512, 4095, 4096, rng.randrange(1 << rng.randrange(1, 45))])) for day in ["a", "b", None] for _ in range(700)]
    rows += [("one", 7), ("none", None)]
    expected = []
    for day in {day for day, size in rows if size is not None}:
        sizes = sorted(size for other, size in rows if other == day and size is not None)
        expected.append((day, len(sizes), *(sizes[math.ceil(p * len(sizes) / 100) - 1] for p in (50, 95, 99))))
    logs = spark.createDataFrame(rows, "day string, ResponseSize long")
    found = nearest_rank_percentiles(logs, "day", F.col("day")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
