"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and failures."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pressgauge.ml.classifier import SentimentClassifier
from pressgauge.ml.features import gold_training_set
from pressgauge.plans.training import ModelStore
from pressgauge.queries import streams, streams_sql
from pressgauge.queries.inputs import read_clean_events
from pressgauge.sources import files, schemas
from pressgauge.sources.codebook import StoredCodebook
from pressgauge.streaming import jobs
from pressgauge.streaming.feed import read_feed
from pressgauge.streaming.tables import EventTable, RetentionPolicy
from tests import samples
from tests.comparing import assert_same_rows, macro_recall, collect_sorted_rows, run_sql

# Each case is (job class, source table, equivalent batch SQL, table to inject a write failure into).
CASES = {
    "gold": (jobs.GoldEvents, "news_events", streams_sql.GOLD_EVENTS, "changes"),
    "weekly alerts": (
        jobs.WeeklyAlerts,
        "news_events",
        streams_sql.WEEKLY_ALERTS,
        "result",
    ),
    "country volume": (
        jobs.CountryDailyVolume,
        "world_events",
        streams_sql.COUNTRY_DAILY_VOLUME,
        "totals",
    ),
    "quality": (jobs.FeedQuality, "world_events", streams_sql.FEED_QUALITY, "result"),
}


def write_feed_batch(
    table_path: str, feed_dir: Path, batch_index: int, num_batches: int
) -> None:
    """Write one interleaved slice of a table to the feed directory, so that records arrive out of order."""
    table = pq.read_table(table_path)
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.take(list(range(batch_index, table.num_rows, num_batches))),
        feed_dir / f"part-{batch_index}.parquet",
    )


@pytest.mark.parametrize("case", CASES)
def test_restarts_and_mid_batch_failure_do_not_change_result(
    spark, awkward_dir, tmp_path, monkeypatch, case
):
    job_class, source_table, sql, failing_table = CASES[case]
    feed_dir = tmp_path / "feed"
    source_path = f"{awkward_dir}/{source_table}.parquet"
    options = (
        {"codebook": StoredCodebook(spark, awkward_dir)}
        if job_class is jobs.GoldEvents
        else {}
    )

    def create_job():
        return job_class(spark, str(tmp_path / "job"), **options)

    def resume_job():
        return create_job().catch_up(
            read_feed(spark, str(feed_dir), job_class.feed_schema, files_per_batch=1)
        )

    write_feed_batch(source_path, feed_dir, 0, 3)
    first_batch_result = resume_job().toArrow()
    write_feed_batch(source_path, feed_dir, 1, 3)
    write_feed_batch(source_path, feed_dir, 2, 3)

    original_write = files.write_table

    def failing_write(df, path, *args, **kwargs):
        if Path(path).parent.name == failing_table:
            raise OSError("made-up storage failure")
        original_write(df, path, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up storage failure"
    ):
        patch.setattr(files, "write_table", failing_write)
        resume_job()
    assert_same_rows(create_job().read(), first_batch_result)

    expected = run_sql(sql, awkward_dir)
    for _ in range(2):
        assert_same_rows(resume_job().select(expected.column_names), expected)


def test_read_feed_accepts_empty_directory_but_rejects_missing_column(spark, tmp_path):
    assert read_feed(spark, str(tmp_path)).isStreaming
    samples.write_parquet(
        tmp_path / "part.parquet", samples.make_raw_events({}), schemas.BRONZE
    )
    with pytest.raises(schemas.MissingColumnError, match="partition_date"):
        read_feed(spark, str(tmp_path), jobs.FeedQuality.feed_schema)


def test_week_is_removed_when_its_only_event_is_retracted(spark, tmp_path):
    job = jobs.WeeklyAlerts(spark, str(tmp_path))
    initial_df = samples.create_bronze_df(
        spark, {"dateadded": 20250106120000}, {"dateadded": 20250113120000}
    )
    earlier_version_other_year_df = samples.create_bronze_df(
        spark, {"ingest_seq": 0, "eventyear": 2024}
    )
    for batch_id, batch_df in enumerate([initial_df, earlier_version_other_year_df]):
        job.apply(job.prepare(batch_df), batch_id)
    assert collect_sorted_rows(job.read(), "semaine", "volume") == [
        (date(2025, 1, 13), 1)
    ]


def test_event_table_upsert_stores_only_changes_and_is_idempotent(spark, tmp_path):
    table = EventTable(
        spark,
        str(tmp_path),
        schemas.schema_of(globaleventid=schemas.LONG, ingest_seq=schemas.LONG),
    )

    def upsert(batch_id, *rows):
        table.upsert(
            batch_id,
            samples.table(spark, "globaleventid bigint, ingest_seq bigint", *rows),
        )

    upsert(0, (1, 10), (2, 20), (3, 30))
    for _ in range(2):
        upsert(1, (1, 10), (2, 25), (3, 5), (4, 40))
    assert collect_sorted_rows(table.changes(1)) == [(3, 5, 1), (3, 30, -1), (4, 40, 1)]
    upsert(2)
    upsert(3, (3, 1), (4, 41))
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20), (3, 1), (4, 40)]
    assert not [path for path in table.read().inputFiles() if "batch=0" in path]


@pytest.mark.parametrize("dealt_rows", [0, EventTable.dealt_rows])
def test_files_read_per_batch_stay_bounded_when_old_events_are_redelivered(
    spark, tmp_path, monkeypatch, dealt_rows
):
    schema = schemas.schema_of(globaleventid=schemas.LONG, ingest_seq=schemas.LONG)
    table = EventTable(
        spark, str(tmp_path), schema, range_ids=60, dealt_rows=dealt_rows
    )
    original_read = EventTable._read
    listed_globs = []
    files_read = set()

    def spy_read(self, directories):
        df = original_read(self, directories)
        files_read.update(df.inputFiles())
        return df

    original_matching = files.matching
    monkeypatch.setattr(EventTable, "_read", spy_read)
    monkeypatch.setattr(
        files,
        "matching",
        lambda session, glob: listed_globs.append(glob)
        or original_matching(session, glob),
    )
    expected, max_files_read = {}, 0
    for batch_id in range(22):
        rows = [(10 * batch_id + n, 1000 + n) for n in range(5, 15)] + [
            (0, 500 + batch_id),
            (1, 500 - batch_id),
        ]
        expected |= {
            event_id: min(ingest_seq, expected.get(event_id, ingest_seq))
            for event_id, ingest_seq in rows
        }
        files_read.clear()
        table.upsert(batch_id, samples.table(spark, schema.toDDL(), *rows).coalesce(1))
        max_files_read = max(max_files_read, len(files_read))

    assert max_files_read <= 6
    assert sum("live" in pattern for pattern in listed_globs) == 1
    assert len(table.live_folders()) <= 10
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_small_batch_writes_one_file_and_retention_deletes_only_current_run_superseded_dirs(
    spark, tmp_path
):
    schema = schemas.schema_of(globaleventid=schemas.LONG, ingest_seq=schemas.LONG)
    previous_run, current_run = (
        EventTable(spark, str(tmp_path), schema, (), 100, 8, 450, RetentionPolicy(1))
        for _ in range(2)
    )
    rng, expected, file_counts, live_dirs = random.Random(1), {}, [], []
    for batch_id, table in enumerate([previous_run, *[current_run] * 7]):
        rows = [
            (event_id, rng.randrange(10**9))
            for event_id in rng.sample(range(2000), 200)
        ]
        expected_upserts = sorted(
            row for row in rows if row[1] < expected.get(row[0], 10**9)
        )
        expected |= dict(expected_upserts)
        table.upsert(batch_id, samples.table(spark, schema.toDDL(), *rows))
        assert (
            collect_sorted_rows(table.changes(batch_id).filter("sign > 0").drop("sign"))
            == expected_upserts
        )
        file_counts.append(
            len(list(tmp_path.glob(f"changes/batch={batch_id}/*/part-*")))
        )
        live_dirs.append(set(table.live_folders()))

    assert file_counts == [1, 1, 8, 1, 1, 8, 1, 1] and collect_sorted_rows(
        current_run.read()
    ) == sorted(expected.items())
    assert (
        set(map(str, tmp_path.glob("changes/*/id_range=*")))
        == live_dirs[0] | live_dirs[-2] | live_dirs[-1]
    )


def test_query_fails_when_file_with_missing_column_arrives_after_feed_is_opened(
    spark, tmp_path
):
    samples.write_parquet(
        tmp_path / "feed" / "a.parquet", samples.make_raw_events({}), schemas.BRONZE
    )
    job = jobs.WeeklyAlerts(spark, str(tmp_path / "job"))
    feed_df = read_feed(spark, str(tmp_path / "feed"))
    pq.write_table(
        samples.create_bronze_df(spark, {}).drop("goldsteinscale").toArrow(),
        tmp_path / "feed" / "b.parquet",
    )
    with pytest.raises(
        StreamingQueryException,
        match=r"b\.parquet lacks the column\(s\) goldsteinscale",
    ):
        job.catch_up(feed_df)
    assert job.read().isEmpty()


def test_streaming_predictions_match_batch_predictions_from_saved_model(
    spark, data_dir, tmp_path
):
    streamed_df = streams.stream_score_events(spark, data_dir, str(tmp_path))
    classifier_path = ModelStore(spark, str(tmp_path)).classifier_path
    late_events_df = gold_training_set(
        read_clean_events(spark, data_dir, "pilier_label", table="late_events"),
        "ingest_seq",
    )
    batch_df = SentimentClassifier.load(spark, classifier_path).predict(late_events_df)
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns))
    assert macro_recall(streamed_df) >= 0.40

    for batch_index in range(2):
        write_feed_batch(
            f"{data_dir}/late_events.parquet", tmp_path / "feed", batch_index, 2
        )
    job = jobs.ScoredEvents(
        spark,
        str(tmp_path / "batched"),
        classifier_path,
        StoredCodebook(spark, data_dir),
    )
    assert_same_rows(
        job.catch_up(read_feed(spark, str(tmp_path / "feed"), files_per_batch=1)),
        streamed_df,
    )
