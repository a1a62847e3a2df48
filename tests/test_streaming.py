"""Tests that streaming jobs match the batch results regardless of arrival order, batching and restarts."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotelab import schema
from quotelab.cli import main
from quotelab.queries import streams
from quotelab.queries.catalog import get_sql_statements
from quotelab.sources.filesystem import Folder
from quotelab.sources.tables import read_table, stream_parquet
from quotelab.streaming import figures, quotes
from quotelab.streaming.archive import read_ingested_files, ingest_folder
from quotelab.streaming.runner import StreamTarget
from tests import by_hand
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    load,
    run_sql,
    settings,
    stop_at_publication,
    write_tree,
)

JOBS = {
    "stream_clean_quotes": quotes.append_clean_quotes,
    "stream_upsert_quotes": quotes.upsert_quotes,
    "stream_latest_closes": quotes.track_latest_closes,
    "stream_outlier_alerts": quotes.raise_outlier_alerts,
    "stream_yearly_close_stats": figures.track_yearly_close_stats,
    "stream_corrected_monthly_means": figures.track_corrected_monthly_means,
    "stream_top_codes_per_year": figures.track_top_codes,
    "stream_feed_quality": figures.track_feed_quality,
}


def write_deliveries(input_dir: Path, name: str, rows: list[dict]) -> None:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema.DELIVERY_SCHEMA), input_dir / f"{name}.parquet"
    )


def simulate_uncommitted_batch(target: StreamTarget, batch_id: int) -> None:
    """Delete a batch's commit log files to simulate a crash between writing the batch and committing it."""
    commit_files = list(Path(target.folder).glob(f"progress/*/commits/*{batch_id}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize(
    "name", ["stream_corrected_monthly_means", "stream_top_codes_per_year"]
)
def test_recovers_from_failure_between_table_commits(
    spark, awkward_dir, tmp_path, name
):
    deliveries_df = stream_parquet(
        spark, f"{awkward_dir}/quote_feed.parquet", schema.DELIVERY_SCHEMA
    )
    with stop_at_publication(2), pytest.raises(StreamingQueryException):
        JOBS[name](deliveries_df, StreamTarget(str(tmp_path))).finish()
    result_df = JOBS[name](deliveries_df, StreamTarget(str(tmp_path))).finish()
    assert_same_rows(result_df, run_sql(get_sql_statements()[name], awkward_dir))


def test_jobs_sharing_a_directory_use_separate_checkpoints(
    spark, awkward_dir, tmp_path
):
    deliveries_df = stream_parquet(
        spark, f"{awkward_dir}/quote_feed.parquet", schema.DELIVERY_SCHEMA
    )
    for name in ("stream_latest_closes", "stream_corrected_monthly_means"):
        result_df = JOBS[name](deliveries_df, StreamTarget(str(tmp_path))).finish()
        assert_same_rows(result_df, run_sql(get_sql_statements()[name], awkward_dir))


def test_most_duplicates_are_dropped_before_stateful_deduplication(
    spark, awkward_dir, tmp_path
):
    message = load(awkward_dir, "quote_feed")[0] | {"code": "A", "valeur": "ALPHA"}
    write_deliveries(
        tmp_path / "inbox",
        "flood",
        [message | {"cloture": 0.0}, message | {"cloture": -0.0}] * 20_000,
    )
    deliveries_df = stream_parquet(
        spark, str(tmp_path / "inbox"), schema.DELIVERY_SCHEMA
    )
    job = quotes.append_clean_quotes(deliveries_df, StreamTarget(str(tmp_path / "job")))
    assert job.finish().count() == 1
    assert (
        job.query.lastProgress.stateOperators[0].customMetrics[
            "numDroppedDuplicateRows"
        ]
        < 20
    )


def test_running_job_output_is_readable_between_batches(spark, awkward_dir, tmp_path):
    feed = load(awkward_dir, "quote_feed")
    input_dir = tmp_path / "inbox"
    write_deliveries(input_dir, "first", feed[:10])
    deliveries_df = stream_parquet(spark, str(input_dir), schema.DELIVERY_SCHEMA)
    job = figures.track_feed_quality(
        deliveries_df, StreamTarget(str(tmp_path / "job"), interval="1 second")
    )
    try:
        job.query.processAllAvailable()
        assert job.query.isActive
        assert sum(row.n_deliveries for row in job.read().collect()) == 10
    finally:
        job.query.stop()


def test_streaming_archive_ingest_matches_reference(spark, data_dir):
    assert_same_rows(
        streams.stream_archive_ingest(spark, data_dir),
        by_hand.read_all_quotes(load(data_dir, "archive_files")),
    )


def test_files_are_ingested_exactly_once_across_restart(spark, awkward_dir, tmp_path):
    files = load(awkward_dir, "archive_files")
    root = tmp_path / "inbox"
    target = StreamTarget(str(tmp_path / "job"))
    write_tree(root, {file["path"]: file["content"] for file in files[::2]})
    with stop_at_publication(2), pytest.raises(StreamingQueryException):
        main(["watch-files", str(root), target.folder])

    write_tree(root, {file["path"]: file["content"] for file in files[1::2]})
    expected_quotes = by_hand.read_all_quotes(files)
    assert_same_rows(ingest_folder(spark, str(root), target).finish(), expected_quotes)
    expected_counts = [
        (path, sum(row[0] == path for row in expected_quotes))
        for path in by_hand.filter_visible_files(files)
    ]
    assert_same_rows(
        read_ingested_files(spark, target).select("path", "n_rows"), expected_counts
    )


def test_each_batch_records_its_files_including_empty_ones(spark, tmp_path):
    contents = {
        "a.txt": b"",
        "b 1:2.csv": b"date;close\n1/1/2020;1",
        "c.txt": b"",
        "_hidden/d.txt": b"x",
    }
    target = StreamTarget(str(tmp_path / "job"))
    with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        ingest_folder(
            spark, write_tree(tmp_path / "in", contents), target, files_per_batch=1
        ).finish()
    expected = [("a.txt", 0), ("b 1:2.csv", 1), ("c.txt", 0)]
    assert_same_rows(
        read_ingested_files(spark, target).select("path", "n_rows"), expected
    )


def test_ingest_folder_does_not_read_stream_checkpoint_files(
    spark, tmp_path, monkeypatch
):
    original_read_text = Folder.read_text

    def read_non_checkpoint_text(folder, name):
        assert "/progress/" not in folder.absolute_path()
        return original_read_text(folder, name)

    monkeypatch.setattr(Folder, "read_text", read_non_checkpoint_text)
    target = StreamTarget(str(tmp_path / "job"))
    root = write_tree(
        tmp_path / "in", {"a%20+.txt": b"", "b%20 +é.csv": b"date;close\n1/1/2020;1"}
    )
    ingest_folder(spark, root, target).finish()
    write_tree(tmp_path / "in", {"c.txt": b""})
    ingest_folder(spark, root, target).finish()
    simulate_uncommitted_batch(target, 1)
    ingest_folder(spark, root, target).finish()
    expected = [("a%20+.txt", 0, 0), ("b%20 +é.csv", 1, 0), ("c.txt", 0, 1)]
    assert_same_rows(
        read_ingested_files(spark, target).select("path", "n_rows", "batch"), expected
    )
