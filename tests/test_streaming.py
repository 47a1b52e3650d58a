"""Streaming load on made-up arrival files: the late-row boundary and deduplication."""

from __future__ import annotations

import os

import pytest

from logsmith.streaming import counts
from logsmith.operators.parse import parse_access_lines


def line(ts: str, url: str) -> str:
    # Made-up access-log line for the test.
    return f'10.0.0.1 - - [{ts} +0000] "GET {url} HTTP/1.1" 200 5'


def write_arrival(folder, name, lines, stamp):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    os.utime(path, (stamp, stamp))


def test_windows_and_alerts_are_emitted_once_when_final(spark, tmp_path):
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    landing, folder, alerts = tmp_path / "landing", str(tmp_path / "windows"), str(tmp_path / "alerts")
    landing.mkdir()
    busy = lambda windows: counts.failing(windows, min_requests=2, min_rate=0.5)

    def deliver(name, rows):
        write_arrival(str(landing), name, [line(ts, url).replace(" 200 ", f" {status} ") for ts, url, status in rows], 1_000)
        counts.start_windows(spark, str(landing), folder, 5).awaitTermination()
        counts.start_windows(spark, str(landing), alerts, 5, busy).awaitTermination()
        return (
            sorted((r.window_start.strftime("%d %H:%M"), r.requests) for r in counts.emitted(spark, folder).collect()),
            [r.window_start.strftime("%d %H:%M") for r in counts.emitted(spark, alerts).collect()],
        )

    assert deliver("1.txt", [("02/Mar/2024:12:01:00", "/a", 500), ("02/Mar/2024:12:06:00", "/a", 200)]) == ([], [])
    # The window of 12:00 gets one more row and is final after this delivery; that of 12:05 is not.
    assert deliver("2.txt", [("02/Mar/2024:12:04:59", "/b", 404), ("03/Mar/2024:12:09:59", "/a", 200)]) == ([("02 12:00", 2)], ["02 12:00"])
    first = [("02 12:00", 2), ("02 12:05", 1)]
    assert deliver("3.txt", [("02/Mar/2024:12:04:00", "/late", 500), ("04/Mar/2024:12:00:00", "/a", 200)]) == (first, ["02 12:00"])
    assert spark.read.parquet(f"{folder}/results").count() == 2
    every = counts.emitted_and_open(spark, folder, 5)
    assert sorted(r.requests for r in every.collect()) == [1, 1, 1, 2]
    # A batch that is run again emits nothing more.
    counts._emit(every, f"{folder}/results", 2)
    assert spark.read.parquet(f"{folder}/results").count() == 2


def test_ranking_follows_every_delivery(spark, tmp_path):
    landing, folder = tmp_path / "landing", str(tmp_path / "ranking")
    landing.mkdir()
    for name, urls, best in (("1.txt", "aab", [("/a", 2)]), ("2.txt", "bbb", [("/b", 4)])):
        write_arrival(str(landing), name, [line("02/Mar/2024:12:00:00", f"/{u}") for u in urls], 1_000)
        counts.start_top_urls(spark, str(landing), folder, 1).awaitTermination()
        assert [tuple(r) for r in counts.latest_ranking(spark, folder).collect()] == best


def test_the_latest_state_needs_no_sort(spark, tmp_path):
    made_up = [(1, 9, "/a", 2, 1, None, 0), (1, 9, "/a", 5, 1, 7, 3), (1, 9, "/a", 5, 1, 7, 3), (1, 9, None, 4, 0, 1, 1), (2, 9, "/a", 1, 0, None, 2)]
    spark.createDataFrame(made_up, "Timestamp long, delivery long, URL string, requests long, errors long, bytes long, batch_id long").write.parquet(str(tmp_path / "state"))
    latest = counts.latest_state(spark, str(tmp_path / "state"), ["Timestamp", "delivery", "URL"])
    assert {tuple(r) for r in latest.collect()} == set(made_up[2:]) and latest.count() == 3
    assert "Sort" not in latest._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def many_partitions(spark):
    """A session that shuffles to far more partitions than it has cores; gives the most that a stream should use."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    spark.conf.set("spark.sql.shuffle.partitions", usual)


def state_partitions(checkpoint) -> int:
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/state/0"))


def landing_with_one_file(tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    write_arrival(str(tmp_path / "landing"), "a.txt", [line("02/Mar/2024:12:00:00", "/a")], 1_000)
    return str(tmp_path / "landing")


def test_window_counts_keep_their_state_in_few_partitions(spark, tmp_path, many_partitions):
    counts.start_windows(spark, landing_with_one_file(tmp_path), str(tmp_path / "windows"), 5).awaitTermination()
    assert 0 < state_partitions(tmp_path / "windows/checkpoint") <= many_partitions


def test_alerts_keep_their_state_in_few_partitions(spark, tmp_path, many_partitions):
    counts.start_windows(spark, landing_with_one_file(tmp_path), str(tmp_path / "alerts"), 15, counts.failing).awaitTermination()
    assert 0 < state_partitions(tmp_path / "alerts/checkpoint") <= many_partitions


def test_rankings_keep_their_state_in_few_partitions(spark, tmp_path, many_partitions):
    counts.start_top_urls(spark, landing_with_one_file(tmp_path), str(tmp_path / "ranking")).awaitTermination()
    assert 0 < state_partitions(tmp_path / "ranking/checkpoint") <= many_partitions
