"""Queries that build, audit and update the medallion layers, plus the views over Gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.operators import cleaning, enrichment, overview
from pressgauge.plans import catch_up, compaction, late_events, layers, rewording
from pressgauge.queries.inputs import (
    read_clean_events,
    resolve_output_folder,
    read_raw_events,
    store_gold,
    table_path,
)
from pressgauge.sources import inventory
from pressgauge.sources.codebook import StoredCodebook
from pressgauge.sources.layers import BRONZE, GOLD, SILVER, LayerStore, read_gold
from pressgauge.sources.schemas import INGEST_SEQ, EVENT_ID
from pressgauge.sources.scratch import materialize
from pressgauge.sources.warehouse import ExtractionSpec, Warehouse


def scan_events(
    spark: SparkSession, data_dir: str, extraction: ExtractionSpec = ExtractionSpec()
) -> DataFrame:
    """Read one year of the home country's usable events from the warehouse without persisting them."""
    return _open_warehouse(spark, data_dir).extract(extraction)


def estimate_extraction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extraction: ExtractionSpec = ExtractionSpec(),
) -> DataFrame:
    """Describe the warehouse and estimate the extraction, first writing a copy partitioned by load date if needed."""
    output_dir = resolve_output_folder(spark, output)
    warehouse = _open_warehouse(spark, data_dir)
    if not warehouse.by_load_day:
        warehouse = Warehouse.store(spark.read.parquet(warehouse.path), output_dir)
    return layers.run_layers(
        LayerStore(spark, output_dir), warehouse, layers.RunMode.ESTIMATE, extraction
    ).result


def extract_bronze(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extraction: ExtractionSpec = ExtractionSpec(),
) -> DataFrame:
    """Write one year of the home country's usable events to Bronze and return the layer."""
    store = _store(spark, output)
    layers.build_bronze(store, _open_warehouse(spark, data_dir), extraction)
    return store.read(BRONZE)


def clean_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast, validate and deduplicate the raw events, write them to Silver, and return the layer."""
    store = _store(spark, output)
    layers.build_silver(store, read_raw_events(spark, data_dir))
    return store.read(SILVER)


def enrich_gold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build Gold from the cleaned events and return the enrichment columns."""
    store = _store(spark, output)
    silver_df = cleaning.to_silver(read_raw_events(spark, data_dir), whole_rows=True)
    layers.build_gold(store, silver_df, StoredCodebook(spark, data_dir))
    return store.read(GOLD).select(EVENT_ID, *enrichment.GOLD_COLUMNS)


def run_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract from the warehouse regardless of scan cost, write all three layers, and summarize Gold."""
    store = _store(spark, output)
    codebook = StoredCodebook(spark, data_dir)
    return layers.run_layers(
        store, _open_warehouse(spark, data_dir), codebook=codebook, confirmed=True
    ).result


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for the raw events, including rejected and duplicate row counts."""
    return cleaning.quality_audit(read_raw_events(spark, data_dir))


def classify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's source domain, language group and source type (national or international)."""
    columns = ("source_domain", "media_lang_group", "source_type")
    return read_clean_events(spark, data_dir, *columns).select(EVENT_ID, *columns)


def variant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event using the alternative rules for Goldstein score, sentiment, outlet and language."""
    columns = (
        "goldstein_public",
        "sentiment_fallback",
        "first_domain",
        "first_lang_group",
    )
    return read_clean_events(spark, data_dir, *columns).select(EVENT_ID, *columns)


def serving_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Gold, read it back as the dashboard does, and return the serving view's derived columns."""
    gold_df = read_gold(
        spark, store_gold(spark, data_dir, resolve_output_folder(spark, output))
    )
    return enrichment.serving_view(gold_df, StoredCodebook(spark, data_dir)).select(
        EVENT_ID,
        "mois",
        "semaine",
        "event_root_label",
        "actor1_type_label",
        "quad_class_label",
        "macro_zone",
        "source_type",
        "stability_index",
    )


def event_day_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Gold, read it back for exploration, and return each event's occurrence date and main metrics."""
    gold_df = read_gold(
        spark, store_gold(spark, data_dir, resolve_output_folder(spark, output))
    )
    view_df = enrichment.event_day_view(gold_df, StoredCodebook(spark, data_dir))
    return view_df.select(
        EVENT_ID,
        *enrichment.EVENT_DAY_COLUMNS,
        "avgtone",
        "goldsteinscale",
        "numarticles"
    )


def merge_late_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Silver, merge late-arriving events, and return every event tagged as stored or inserted."""
    store = _build_store_with_silver(spark, data_dir, output)
    merged_df = late_events.merge_late_events(
        store, read_raw_events(spark, data_dir, "late_events")
    )
    return merged_df.select(
        EVENT_ID,
        "dateadded",
        "actor1name",
        "goldsteinscale",
        "avgtone",
        "numarticles",
        "origin",
    )


def extend_gold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Silver and Gold, merge late-arriving events, append only the new ones to Gold, and summarize it."""
    store = _build_store_with_silver(spark, data_dir, output)
    codebook = StoredCodebook(spark, data_dir)
    store.write_parquet(
        GOLD,
        enrichment.to_gold(store.read(SILVER), codebook),
        enrichment.preserves_partitioning(codebook),
    )
    late_events.merge_late_events(
        store, read_raw_events(spark, data_dir, "late_events"), codebook
    )
    return overview.gold_summary(store.read(GOLD))


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Silver and its monthly summary, merge late-arriving events, and refresh only the affected months."""
    store = _build_store_with_silver(spark, data_dir, output)
    return late_events.merge_and_summarize(
        store, read_raw_events(spark, data_dir, "late_events")
    )


def catch_up_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one year, incrementally load later days, and tag each Gold event as inserted, replaced or kept."""
    store = _store(spark, output)
    warehouse = _open_warehouse(spark, data_dir)
    codebook = StoredCodebook(spark, data_dir)
    layers.run_layers(store, warehouse, codebook=codebook, confirmed=True)
    snapshot_df = materialize(
        store.read(GOLD).select(EVENT_ID, F.col(INGEST_SEQ).alias("started_as")), "gold"
    )
    catch_up.catch_up_layers(store, warehouse, codebook)

    bronze_counts_df = (
        store.read(BRONZE).groupBy(EVENT_ID).agg(F.count("*").alias("bronze_rows"))
    )
    action = F.when(F.isnull("started_as"), "inserted").when(
        F.col("started_as") != F.col(INGEST_SEQ), "replaced"
    )
    events_df = (
        store.read(GOLD)
        .join(bronze_counts_df, EVENT_ID)
        .join(snapshot_df, EVENT_ID, "left")
    )
    columns = (
        EVENT_ID,
        INGEST_SEQ,
        "actor1name",
        "numarticles",
        "event_date",
        "pilier_label",
        "media_lang_group",
    )
    return events_df.select(
        *columns, "bronze_rows", action.otherwise("kept").alias("row_action")
    )


def reword_gold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Gold with the built-in labels, relabel it using the codebook in ``data_dir``, and count the changes."""
    store = _store(spark, output)
    store.write(
        GOLD,
        enrichment.to_gold(
            cleaning.to_silver(read_raw_events(spark, data_dir), whole_rows=True)
        ),
    )
    return rewording.reword_gold(store, StoredCodebook(spark, data_dir))


def compact_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Silver and Gold, merge late-arriving events, compact fragmented months, and read back each format."""
    store = _store(spark, output)
    store.write(SILVER, layers.build_silver_rows(read_raw_events(spark, data_dir)))
    layers.build_gold(
        store, store.read(SILVER), StoredCodebook(spark, data_dir), by_month=True
    )
    late_events.merge_late_events(
        store, read_raw_events(spark, data_dir, "late_events")
    )
    report_df = compaction.compact_layers(store)
    return report_df.join(
        compaction.monthly_totals(store), inventory.PARTITION_KEYS, "left"
    )


def quarantine_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows dropped by cleaning; return the reasons and the retained row's ingest sequence, if any."""
    quarantine_df = layers.build_quarantine(
        _store(spark, output), read_raw_events(spark, data_dir)
    )
    return quarantine_df.select(
        INGEST_SEQ, EVENT_ID, "dropped_rows", "reasons", "kept_seq"
    )


def _open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.at(spark, table_path(data_dir, "world_events"))


def _store(spark: SparkSession, output: str | None) -> LayerStore:
    return LayerStore(spark, resolve_output_folder(spark, output))


def _build_store_with_silver(
    spark: SparkSession, data_dir: str, output: str | None
) -> LayerStore:
    store = _store(spark, output)
    store.write_parquet(
        SILVER, layers.build_silver_rows(read_raw_events(spark, data_dir))
    )
    return store
