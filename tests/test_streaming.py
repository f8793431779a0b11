"""Streaming jobs match batch results despite out-of-order input and mid-batch failures."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, floor, unix_seconds

from linkloom.cli import main
from linkloom.queries import streams
from linkloom.sources import schemas
from linkloom.sources.tables import Tables
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.base import backfill
from linkloom.streaming.follows import (
    EdgeStateStream,
    FollowBackStream,
    FollowWindowStream,
)
from linkloom.streaming.lines import DegreeStream, PageRankStream
from linkloom.streaming.words import (
    NeighborAverageStream,
    PopularVertexStream,
    WordGraphStream,
)
from tests.compare import assert_matches_sql, assert_same_rows

# Job class -> (source table, table whose version 2 commit fails, SQL for the expected result).
CRASH_RECOVERY_CASES = {
    DegreeStream: ("edge_lines", "quarantine", streams.STREAM_EDGE_LIST_DEGREES_SQL),
    PageRankStream: ("link_lines", "quarantine", streams.STREAM_PAGERANK_LINKS_SQL),
    WordGraphStream: ("word_files", "edges", streams.STREAM_WORD_GRAPH_SQL),
    PopularVertexStream: ("word_files", "leaders", streams.STREAM_POPULAR_VERTICES_SQL),
    NeighborAverageStream: (
        "word_file_changes",
        "averages",
        streams.STREAM_AVERAGE_NEIGHBOR_WORDS_SQL,
    ),
    EdgeStateStream: ("edge_changes", "quarantine", streams.STREAM_EDGE_STATE_SQL),
    FollowWindowStream: (
        "edge_changes",
        "set_aside",
        streams.STREAM_FOLLOW_WINDOWS_SQL,
    ),
    FollowBackStream: ("edge_changes", "matches", streams.STREAM_FOLLOW_BACKS_SQL),
}
BASE_TIMESTAMP = datetime(2026, 3, 7, 12, tzinfo=timezone.utc)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


@pytest.mark.parametrize("job_type", CRASH_RECOVERY_CASES)
def test_restart_after_crash_matches_batch_result(
    spark, tiny_dir, tmp_path, monkeypatch, job_type
):
    source, failing_table, sql = CRASH_RECOVERY_CASES[job_type]
    tables = Tables(spark, tiny_dir)
    input_dir = str(tmp_path / "inbox")
    original_commit = VersionedTable._commit
    options = (
        {"initial": tables.path("word_files")}
        if job_type is NeighborAverageStream
        else {}
    )
    tables.read(source).repartition(2).write.parquet(input_dir)

    def failing_commit(table, kind, rows, version):
        if table.path.endswith(failing_table) and version == 2:
            raise OSError("made-up power cut")
        original_commit(table, kind, rows, version)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power"
    ):
        patched.setattr(VersionedTable, "_commit", failing_commit)
        job_type(spark, str(tmp_path / "job"), **options).catch_up(
            input_dir, files_per_batch=1
        )
    restarted_job = job_type(spark, str(tmp_path / "job"), **options)
    restarted_job.catch_up(input_dir, files_per_batch=1)
    assert_matches_sql(restarted_job.result(), sql, tiny_dir)


def test_text_files_are_ingested_regardless_of_modification_time(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, text in {"a.txt": "# note\n1 2\n", "b.txt": "2 1\nbroken\n1 1\n"}.items():
        (tmp_path / "inbox" / name).write_text(text)
        if name == "b.txt":
            os.utime(tmp_path / "inbox" / name, (1, 1))
        assert (
            main(["stream-degrees", f"{tmp_path}/inbox", f"{tmp_path}/job", "--text"])
            == 0
        )
    job = DegreeStream(spark, str(tmp_path / "job"))
    assert_same_rows(job.result(), [(1, 2, 2), (2, 1, 1)])
    assert_same_rows(job.quarantine.read(), [("b.txt", 2, "broken")])


def test_follow_back_matches_within_one_day_inclusive_in_any_arrival_order(
    spark, tmp_path
):
    add_events = [
        (2, 1, BASE_TIMESTAMP + DAY),
        (2, 1, BASE_TIMESTAMP + DAY + TICK),
        (2, 1, BASE_TIMESTAMP),
        (2, 1, BASE_TIMESTAMP + TICK),
    ]
    add_events.append((1, 2, BASE_TIMESTAMP))
    rows = [
        (n, src, dst, "add", event_time, BASE_TIMESTAMP)
        for n, (src, dst, event_time) in enumerate(add_events)
    ]
    changes = spark.createDataFrame(rows * 2, schemas.EDGE_CHANGES_SCHEMA)
    matches = backfill(
        FollowBackStream(spark, str(tmp_path)), changes, col("change_id"), 2
    )
    assert_same_rows(matches, [(4, 0, 1, 2, 86_400), (4, 3, 1, 2, 0)])


def test_lateness_is_evaluated_per_change_despite_clock_skew(spark, tmp_path):
    timestamps = [
        (BASE_TIMESTAMP + 400 * DAY, BASE_TIMESTAMP),
        (None, BASE_TIMESTAMP),
        (BASE_TIMESTAMP, BASE_TIMESTAMP + DAY),
        (BASE_TIMESTAMP, BASE_TIMESTAMP + DAY + TICK),
    ]
    rows = [(n, 1, n, "add", *pair) for n, pair in enumerate(timestamps)]
    job = FollowWindowStream(spark, str(tmp_path))
    changes = spark.createDataFrame(rows * 2, schemas.EDGE_CHANGES_SCHEMA)
    hourly_counts = backfill(job, changes, unix_seconds("received_at"), 2)
    assert_same_rows(hourly_counts.drop("hour_start"), [(0, 1, 0), (2, 1, 0)])
    rejected_df = job.set_aside.read().select("change_id", "reason")
    assert_same_rows(rejected_df, [(1, "invalid"), (3, "too late")])


def test_no_changes_are_lost_when_files_arrive_weeks_out_of_order(
    spark, small_dir, tmp_path
):
    changes = Tables(spark, small_dir).read("edge_changes")
    input_dir = str(tmp_path / "inbox")
    job = FollowWindowStream(spark, str(tmp_path / "job"))
    for day_bucket in (2, 1, 0):
        in_bucket = floor(dayofmonth("received_at") / 11) == day_bucket
        changes.filter(in_bucket).write.parquet(input_dir, mode="append")
        query = job.start(input_dir, state_partitions=2)
        query.awaitTermination()
    n_counted = job.result().agg(F.sum(col("n_adds") + col("n_removes"))).first()[0]
    assert n_counted + job.set_aside.read().count() == changes.distinct().count()
    assert_matches_sql(job.result(), streams.STREAM_FOLLOW_WINDOWS_SQL, small_dir)
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
