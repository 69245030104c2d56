"""Streaming jobs that process all available data in a raw table. Rerunning with the same ``output`` resumes a job."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.ml.evaluation import Holdout
from pressgauge.ml.storage import has_model
from pressgauge.plans.training import ModelStore
from pressgauge.queries.inputs import resolve_output_folder, table_path
from pressgauge.queries.learning import training_set
from pressgauge.sources.codebook import StoredCodebook
from pressgauge.sources.schemas import INGEST_SEQ, EVENT_ID
from pressgauge.streaming import jobs
from pressgauge.streaming.feed import read_feed


def stream_gold_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update Gold from the home country's feed, and return its main columns."""
    job = jobs.GoldEvents(
        spark, resolve_output_folder(spark, output), StoredCodebook(spark, data_dir)
    )
    return job.catch_up(read_feed(spark, table_path(data_dir, "news_events"))).select(
        EVENT_ID,
        INGEST_SEQ,
        "actor1name",
        "avgtone",
        "numarticles",
        "event_date",
        "pilier",
        "pilier_label",
        "sentiment_proxy",
        "source_domain",
        "media_lang_group",
        "has_geo",
    )


def stream_weekly_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update weekly volumes and alert levels from the home country's feed."""
    job = jobs.WeeklyAlerts(spark, resolve_output_folder(spark, output))
    return job.catch_up(read_feed(spark, table_path(data_dir, "news_events")))


def stream_country_daily_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily article volume and tone per country from the world feed."""
    job = jobs.CountryDailyVolume(spark, resolve_output_folder(spark, output))
    return job.catch_up(read_feed(spark, table_path(data_dir, "world_events")))


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update data quality defect counts per load date from the world feed."""
    job = jobs.FeedQuality(spark, resolve_output_folder(spark, output))
    return job.catch_up(
        read_feed(spark, table_path(data_dir, "world_events"), job.feed_schema)
    )


def stream_score_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the classifier unless ``output`` already has one, then score late events as they arrive."""
    model_store = ModelStore(spark, resolve_output_folder(spark, output))
    if not has_model(spark, model_store.classifier_path):
        Holdout.fit(training_set(spark, data_dir)).classifier.save(
            model_store.classifier_path
        )
    job = jobs.ScoredEvents(
        spark,
        model_store.root,
        model_store.classifier_path,
        StoredCodebook(spark, data_dir),
    )
    return job.catch_up(read_feed(spark, table_path(data_dir, "late_events")))
