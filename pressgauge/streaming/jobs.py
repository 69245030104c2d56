"""Streaming jobs. Each stores its tables and checkpoint in one folder and resumes from there on restart."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructType

from pressgauge.functions import dates, scores
from pressgauge.functions.values import percent
from pressgauge.ml.classifier import SentimentClassifier
from pressgauge.ml.features import gold_training_set
from pressgauge.operators import cleaning, enrichment, geography, signals
from pressgauge.sources import schemas
from pressgauge.sources.codebook import DEFAULT_CODEBOOK, Codebook
from pressgauge.sources.schemas import (
    DATE,
    INGEST_SEQ,
    DOUBLE,
    EVENT_ID,
    LOAD_DAY,
    LONG,
    TEXT,
    schema_of,
)
from pressgauge.sources.scratch import temporary_tables
from pressgauge.streaming.tables import SnapshotTable, EventTable

# Running sums use decimals: adding and later retracting a double would leave floating-point error.
EXACT_SUM_TYPE = DecimalType(38, 20)


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch of a feed to tables under ``folder``."""

    feed_schema = schemas.BRONZE
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Build the stream whose batches are passed to :meth:`apply`. Defaults to valid rows with normalized actors."""
        return cleaning.normalize_actors(cleaning.valid_deliveries(feed))

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"15 minutes"``. Without one, process available data and stop."""
        process_batch = temporary_tables()(self.apply)
        writer = (
            self.prepare(feed)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the stored result."""
        self.start(feed).awaitTermination()
        return self.read()


class GoldEvents(StreamJob):
    """Maintains the Gold layer by validating, deduplicating and enriching events as they arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, codebook: Codebook = DEFAULT_CODEBOOK
    ):
        super().__init__(spark, folder)
        self.codebook = codebook
        self.events = EventTable(spark, f"{folder}/gold", schemas.GOLD)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.events.upsert(
            batch_id,
            enrichment.to_gold(cleaning.deduplicate_deliveries(batch), self.codebook),
        )

    def read(self) -> DataFrame:
        return self.events.read()


class ScoredEvents(StreamJob):
    """Stores each event's actual sentiment and the prediction of a saved classifier, without retraining."""

    SCHEMA = schema_of(
        globaleventid=LONG, ingest_seq=LONG, sentiment=TEXT, predicted=TEXT
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classifier_path: str,
        codebook: Codebook = DEFAULT_CODEBOOK,
    ):
        super().__init__(spark, folder)
        self.codebook = codebook
        self.classifier = SentimentClassifier.load(spark, classifier_path)
        self.events = EventTable(spark, f"{folder}/predictions", self.SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        labelled_df = enrichment.derive_columns(
            cleaning.deduplicate_deliveries(batch),
            "pilier_label",
            codebook=self.codebook,
        )
        self.events.upsert(
            batch_id,
            self.classifier.predict(gold_training_set(labelled_df, INGEST_SEQ)),
        )

    def read(self) -> DataFrame:
        return self.events.read()


class RunningTotals(StreamJob):
    """Maintains per-key sums over each event's earliest record by adding inserts and subtracting retractions.

    Filters apply to these changes rather than to the feed, because a record that is filtered out may still
    supersede one that is kept. The calendar bounds the size of the totals, so each batch writes a full snapshot.
    """

    event_columns: tuple[str, ...]
    keys: tuple[str, ...]
    totals_schema: StructType
    result_schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        state_schema = StructType(
            [
                schemas.SILVER[name]
                for name in (EVENT_ID, INGEST_SEQ, *self.event_columns)
            ]
        )
        self.events = EventTable(
            spark, f"{folder}/events", state_schema, tracked=self.event_columns
        )
        self.totals = SnapshotTable(spark, f"{folder}/totals", self.totals_schema)
        self.results = SnapshotTable(spark, f"{folder}/result", self.result_schema)

    @abstractmethod
    def keyed(self, events: DataFrame) -> DataFrame:
        """Filter to the events to aggregate and add their grouping keys."""

    @abstractmethod
    def amounts(self) -> dict[str, Column]:
        """Return the per-event expression to sum for each total, excluding the ``events`` count."""

    @abstractmethod
    def result(self, totals: DataFrame) -> DataFrame:
        """Compute the output metrics from the running totals."""

    def prepare(self, feed: DataFrame) -> DataFrame:
        return super().prepare(feed).select(EVENT_ID, INGEST_SEQ, *self.event_columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.events.upsert(batch_id, cleaning.deduplicate_deliveries(batch))
        amounts = {"events": F.lit(1)} | self.amounts()
        deltas = {
            name: F.when(F.col("sign") > 0, amount).otherwise(-amount)
            for name, amount in amounts.items()
        }
        changes = (
            self.keyed(self.events.changes(batch_id))
            .withColumns(deltas)
            .to(self.totals_schema)
        )
        combined_df = self.totals.latest(before=batch_id).union(changes)
        totals = combined_df.groupBy(*self.keys).agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in amounts)
        )
        self.totals.write(batch_id, totals.filter("events > 0"))
        self.results.write(batch_id, self.result(self.totals.read(batch_id)))

    def read(self) -> DataFrame:
        return self.results.latest()


class WeeklyAlerts(RunningTotals):
    """Weekly volumes and alert levels for one year. Each batch rescores earlier weeks against the updated history."""

    event_columns = ("dateadded", "eventyear", "quadclass")
    keys = ("semaine",)
    totals_schema = schema_of(semaine=DATE, events=LONG, conflicts=LONG)
    result_schema = schema_of(
        semaine=DATE, volume=LONG, pct_conflit=DOUBLE, z_score=DOUBLE, alerte=TEXT
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        year: int | None = enrichment.SERVING_YEAR,
    ):
        super().__init__(spark, folder)
        self.year = year

    def keyed(self, events: DataFrame) -> DataFrame:
        return enrichment.filter_by_year(events, self.year).withColumn(
            "semaine", dates.week_start("dateadded")
        )

    def amounts(self) -> dict[str, Column]:
        return {"conflicts": scores.is_conflict().cast("int")}

    def result(self, totals: DataFrame) -> DataFrame:
        weekly_df = totals.withColumns(
            {"volume": F.col("events"), "pct_conflit": percent("conflicts", "events")}
        )
        return signals.score_weeks(weekly_df)


class CountryDailyVolume(RunningTotals):
    """Event and article counts, average tone and average Goldstein score by country and event day, including late data."""

    event_columns = (
        "actiongeo_countrycode",
        "sqldate",
        "numarticles",
        "avgtone",
        "goldsteinscale",
    )
    keys = ("country", "event_day")
    totals_schema = schema_of(
        country=TEXT,
        event_day=DATE,
        events=LONG,
        articles=LONG,
        toned=LONG,
        tone=EXACT_SUM_TYPE,
        impact=EXACT_SUM_TYPE,
    )
    result_schema = schema_of(
        country=TEXT,
        event_day=DATE,
        nb_events=LONG,
        volume_articles=LONG,
        avg_tone=DOUBLE,
        avg_goldstein=DOUBLE,
    )

    def keyed(self, events: DataFrame) -> DataFrame:
        return enrichment.derive_columns(
            enrichment.filter_known_day(geography.with_country(events)), "event_day"
        )

    def amounts(self) -> dict[str, Column]:
        return {
            "articles": F.col("numarticles"),
            "toned": F.isnotnull("avgtone").cast("int"),
            "tone": F.col("avgtone").cast(EXACT_SUM_TYPE),
            "impact": F.col("goldsteinscale").cast(EXACT_SUM_TYPE),
        }

    def result(self, totals: DataFrame) -> DataFrame:
        return totals.withColumns(
            {
                "nb_events": F.col("events"),
                "volume_articles": F.col("articles"),
                "avg_tone": F.try_divide(F.col("tone").cast("double"), "toned"),
                "avg_goldstein": F.col("impact").cast("double") / F.col("events"),
            }
        )


class FeedQuality(StreamJob):
    """Running defect counts per load day. Duplicates are counted, so Spark's built-in aggregation state is sufficient."""

    feed_schema = schemas.WAREHOUSE
    output_mode = "complete"
    SCHEMA = schema_of(
        load_day=TEXT,
        rows_in=LONG,
        missing_actor1=LONG,
        invalid_dateadded=LONG,
        codes_out_of_range=LONG,
        rows_rejected=LONG,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = SnapshotTable(spark, f"{folder}/result", self.SCHEMA)

    def prepare(self, feed: DataFrame) -> DataFrame:
        load_day = F.coalesce(F.col(LOAD_DAY).cast("string"), F.lit("inconnu")).alias(
            "load_day"
        )
        return (
            cleaning.cast_columns(feed).groupBy(load_day).agg(*cleaning.defect_counts())
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(batch_id, batch)

    def read(self) -> DataFrame:
        return self.counts.latest()
