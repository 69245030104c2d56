"""Shared query inputs, built from the raw tables with only the requested derived columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pressgauge.operators import cleaning, enrichment, geography
from pressgauge.operators.selection import Selection
from pressgauge.sources import files, schemas, scratch
from pressgauge.sources.codebook import StoredCodebook
from pressgauge.sources.layers import GOLD, LayerStore

# Default selection for the filtered queries: security and social events with negative or neutral sentiment.
WATCH_LIST = Selection(
    date(2025, 2, 1), date(2025, 11, 30), ("securite", "social"), ("négatif", "neutre")
)

# Narrow columns derived from the source URL. Deriving them before cleaning keeps the long URL out of the shuffle.
URL_DERIVED_COLUMNS = (
    "source_domain",
    "media_lang_group",
    "source_type",
    "first_domain",
    "first_lang_group",
)


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch directory."""
    return output or scratch.create_scratch_folder(spark, "output")


def read_raw_events(
    spark: SparkSession, data_dir: str, table: str = "news_events"
) -> DataFrame:
    """Read a table of raw events with the Bronze schema."""
    return files.read_parquet_with_schema(
        spark, table_path(data_dir, table), schemas.BRONZE
    )


def read_clean_events(
    spark: SparkSession,
    data_dir: str,
    *derived_columns: str,
    table: str = "news_events",
) -> DataFrame:
    """Read valid, deduplicated events from all years, adding ``event_date`` and ``derived_columns``."""
    codebook = StoredCodebook(spark, data_dir)
    url_columns = [name for name in derived_columns if name in URL_DERIVED_COLUMNS]
    other_columns = [
        name for name in derived_columns if name not in URL_DERIVED_COLUMNS
    ]
    silver = cleaning.to_silver(
        enrichment.derive_columns(
            read_raw_events(spark, data_dir, table), *url_columns, codebook=codebook
        )
    )
    return enrichment.derive_columns(
        enrichment.with_event_date(silver), *other_columns, codebook=codebook
    )


def read_serving_events(
    spark: SparkSession, data_dir: str, *derived_columns: str
) -> DataFrame:
    """Read the serving view: clean events filtered to the dashboard year."""
    return enrichment.filter_by_year(
        read_clean_events(spark, data_dir, *derived_columns)
    )


def read_dated_events(
    spark: SparkSession, data_dir: str, *derived_columns: str
) -> DataFrame:
    """Read the event-day view: clean events with a known ``event_day``."""
    return enrichment.filter_known_day(
        read_clean_events(spark, data_dir, "event_day", *derived_columns)
    )


def read_country_events(
    spark: SparkSession, data_dir: str, *derived_columns: str
) -> DataFrame:
    """Read the clean events in ``world_events`` that have a ``country``."""
    return geography.with_country(
        read_clean_events(spark, data_dir, *derived_columns, table="world_events")
    )


def store_gold(spark: SparkSession, data_dir: str, output: str) -> str:
    """Write the Parquet copy of Gold for queries that read from it, and return its path."""
    store = LayerStore(spark, output)
    silver = cleaning.to_silver(read_raw_events(spark, data_dir), whole_rows=True)
    store.write_parquet(
        GOLD, enrichment.to_gold(silver, StoredCodebook(spark, data_dir))
    )
    return store.parquet_path(GOLD)
