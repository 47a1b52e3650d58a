"""Run ids of the load journal."""

from __future__ import annotations

from logsmith.sources.journal import JOURNAL_SCHEMA, new_runs


def test_new_runs_are_distinct_and_above_the_largest(spark):
    files = spark.createDataFrame([(f"srv{n}.txt",) for n in range(20)], "source_file string").repartition(5)
    for last in (0, 41):
        journal = spark.createDataFrame([(last, "old.txt", "committed", None, None)] if last else [], JOURNAL_SCHEMA)
        runs = new_runs(journal, files).collect()
        assert len({r.run_id for r in runs}) == len({r.source_file for r in runs}) == 20
        assert min(r.run_id for r in runs) > last
