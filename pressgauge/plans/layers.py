"""Medallion pipeline: extract raw events into Bronze, clean them into Silver and enrich them into Gold."""

import logging
from dataclasses import dataclass, field
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import run_concurrently
from pressgauge.functions.dates import month_label
from pressgauge.operators import cleaning, enrichment, overview
from pressgauge.operators.quarantine import discarded_deliveries
from pressgauge.plans.monthly import store_monthly_summary
from pressgauge.plans.publishing import publish
from pressgauge.sources import files
from pressgauge.sources.codebook import Codebook
from pressgauge.sources.coverage import ExtractionCoverage
from pressgauge.sources.deliveries import BATCH_COLUMN, RawEventStore
from pressgauge.sources.exports import read_export
from pressgauge.sources.layers import (
    BRONZE,
    GOLD,
    MONTH_COLUMN,
    SILVER,
    LayerSize,
    LayerStore,
)
from pressgauge.sources.schemas import INGEST_SEQ, EVENT_ID, require_columns
from pressgauge.sources.scratch import temporary_tables
from pressgauge.sources.warehouse import ExtractionSpec, Warehouse
from pressgauge.sources.wording import GoldCodebookStore

log = logging.getLogger(__name__)

# Values of Silver's ``origin`` column: the event came from Bronze, or from a late batch.
STORED = "stored"
INSERTED = "inserted"


class RunMode(StrEnum):
    """Pipeline mode: run every stage, only estimate the scan, or rebuild Silver and Gold from stored Bronze."""

    FULL = "full"
    ESTIMATE = "estimate"
    RESTART = "restart"


class ScanNotConfirmedError(RuntimeError):
    """The extraction would exceed its scan budget and has not been confirmed."""


@dataclass
class LayerRunResult:
    """Outcome of a pipeline run. ``result`` is the Gold summary, or the scan estimate in estimate mode."""

    result: DataFrame
    sizes: dict[str, LayerSize] = field(default_factory=dict)
    audit: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class ImportResult:
    """Size of the imported data and, for CSV input, the number of ``headers`` and ``malformed`` records.

    For CSV, ``origins`` maps each ingest sequence number to its file and line; ``rejects`` holds the malformed text.
    """

    size: LayerSize
    headers: int = 0
    malformed: int = 0
    origins: DataFrame | None = None
    rejects: DataFrame | None = None


def run_layers(
    store: LayerStore,
    warehouse: Warehouse | None = None,
    mode: RunMode | str = RunMode.FULL,
    extraction: ExtractionSpec = ExtractionSpec(),
    codebook: Codebook | None = None,
    confirmed: bool = False,
) -> LayerRunResult:
    """Run the pipeline. A scan that exceeds the extraction budget runs only if ``confirmed`` is set.

    Each layer is built from the stored upstream layer, so an interrupted run can restart from Bronze. Previously
    merged late batches are reapplied. If ``codebook`` is omitted, Gold keeps its current codebook.
    """
    mode = RunMode(mode)
    if mode is not RunMode.RESTART and warehouse is None:
        raise ValueError(f"mode '{mode}' needs a warehouse table")
    if mode is RunMode.ESTIMATE:
        return LayerRunResult(warehouse.estimate(extraction))

    sizes = {}
    if mode is RunMode.FULL:
        check_budget(warehouse, extraction, confirmed)
        sizes[BRONZE.name] = build_bronze(store, warehouse, extraction)
    bronze = (
        store.read(BRONZE)
        if mode is RunMode.FULL
        else RawEventStore(store).checked_bronze()
    )
    sizes[SILVER.name], audit = build_silver(store, bronze)
    sizes[GOLD.name] = build_gold(store, store.read(SILVER), codebook, by_month=True)
    ExtractionCoverage(store).confirm()
    return LayerRunResult(overview.gold_summary(store.read(GOLD)), sizes, audit)


def check_budget(
    warehouse: Warehouse, extraction: ExtractionSpec, confirmed: bool
) -> None:
    """Estimate the scan size and raise if it is over budget and not confirmed."""
    volume = warehouse.scan_volume(extraction).first()
    log.info(
        "the extraction scans up to %.3f GB of a %.1f MB table",
        volume.scan_gb,
        volume.size_mb,
    )
    if volume.over_budget and not confirmed:
        raise ScanNotConfirmedError(
            f"the extraction would scan {volume.scan_gb:.3f} GB, above its budget of {extraction.budget_gb} GB"
        )


def build_bronze(
    store: LayerStore,
    warehouse: Warehouse,
    extraction: ExtractionSpec = ExtractionSpec(),
) -> LayerSize:
    """Overwrite Bronze with the extracted events and record the load days covered."""
    size = RawEventStore(store).replace_bronze(warehouse.extract(extraction))
    ExtractionCoverage(store).note_extracted(extraction)
    return size


def extract_from_catalog(
    store: LayerStore,
    table: str,
    extraction: ExtractionSpec = ExtractionSpec(),
    confirmed: bool = False,
) -> DataFrame:
    """Profile a catalog table, overwrite Bronze with the extracted rows, and return a per-partition report."""
    warehouse = Warehouse.named(store.spark, table)
    log.info("%s: %s", table, warehouse.estimate(extraction).first().asDict())
    check_budget(warehouse, extraction, confirmed)
    build_bronze(store, warehouse, extraction)
    return warehouse.account(extraction)


@temporary_tables()
def import_bronze(
    store: LayerStore, export_path: str, file_format: str = "parquet"
) -> ImportResult:
    """Overwrite Bronze with an export from another tool, from which the pipeline can then restart.

    A CSV import also overwrites the ``bronze/origins`` lineage table and the ``bronze/rejects`` quarantine table.
    """
    export = read_export(store.spark, export_path, file_format)
    size = RawEventStore(store).replace_bronze(export.rows)
    log.info(
        "%s: %d headers, %d records, %d malformed",
        export_path,
        export.headers,
        size.rows,
        export.malformed,
    )
    if export.origins is None:
        return ImportResult(size)
    audit_tables = publish(
        {"origins": export.origins, "rejects": export.rejects},
        f"{store.root}/{BRONZE.name}",
    )
    return ImportResult(size, export.headers, export.malformed, **audit_tables)


def build_record_lineage(store: LayerStore, import_result: ImportResult) -> DataFrame:
    """Return each imported CSV record with its source line and Bronze values, which are null for malformed records."""
    accepted = import_result.origins.join(store.read(BRONZE), INGEST_SEQ)
    return accepted.unionByName(import_result.rejects, allowMissingColumns=True)


def build_silver(
    store: LayerStore, bronze: DataFrame
) -> tuple[LayerSize, dict[str, int]]:
    """Rebuild Silver and its monthly summary from the cleaned events of Bronze and the store's merged batches.

    Returns Silver's size and the data quality counts for Bronze.
    """
    merged_batches = RawEventStore(store).merged_batches()
    if merged_batches is None:
        size = store.write(SILVER, build_silver_rows(bronze))
        bronze_event_count = size.rows
    else:
        size = store.write(
            SILVER,
            cleaning.deduplicate_deliveries(
                build_silver_candidates(bronze, merged_batches),
                BATCH_COLUMN,
                whole_rows=True,
            ),
        )
        bronze_event_count = (
            store.read_stored(SILVER).filter(F.col("origin") == STORED).count()
        )
        log.info(
            "%d events of merged batches were kept", size.rows - bronze_event_count
        )
    quality_counts = cleaning.quality_audit(bronze, rows_out=bronze_event_count)
    audit, _ = run_concurrently(
        store.spark,
        lambda: quality_counts.first().asDict(),
        lambda: store_monthly_summary(store),
    )
    log.info("cleaning: %s", audit)
    return size, audit


@temporary_tables()
def build_quarantine(store: LayerStore, bronze: DataFrame) -> DataFrame:
    """Overwrite the store's ``quarantine`` table with the records dropped during cleaning, and return it."""
    require_columns(bronze, BRONZE.schema.names, "Bronze")
    return files.store_table(discarded_deliveries(bronze), f"{store.root}/quarantine")


@temporary_tables()
def build_gold(
    store: LayerStore,
    silver: DataFrame,
    codebook: Codebook | None = None,
    by_month: bool = False,
) -> LayerSize:
    """Overwrite Gold with the enriched events, log pillar shares and the geolocated event count, and return its size.

    ``codebook`` is saved for later jobs. It defaults to the last saved codebook, falling back to the built-in one.
    Set ``by_month`` when the input is stored Silver, already partitioned by month, to avoid repartitioning it.
    """
    codebook_store = GoldCodebookStore(store)
    codebook = codebook or codebook_store.codebook()
    gold = enrichment.to_gold(silver, codebook)
    with codebook_store.changing_to(codebook, "rebuild"):
        size = store.write(
            GOLD, gold, by_month and enrichment.preserves_partitioning(codebook)
        )
    pillar_counts = (
        store.read(GOLD)
        .groupBy("pilier")
        .agg(F.count("*"), F.count_if("has_geo"))
        .collect()
    )
    shares = {
        pillar: f"{100 * event_count / size.rows:.1f}%"
        for pillar, event_count, _ in pillar_counts
    }
    log.info(
        "pillars: %s; located events: %d",
        shares,
        sum(geolocated_count for _, _, geolocated_count in pillar_counts),
    )
    return size


def build_silver_rows(bronze: DataFrame, origin: str = STORED) -> DataFrame:
    """Clean raw events and add Silver's metadata columns: the month partition and ``origin``."""
    require_columns(bronze, BRONZE.schema.names, "Bronze")
    return _with_metadata_columns(cleaning.to_silver(bronze, whole_rows=True), origin)


def build_silver_candidates(
    bronze: DataFrame, merged_batches: DataFrame | None
) -> DataFrame:
    """Return all valid records as stored Silver rows with their ``BATCH_COLUMN``, before deduplication.

    The batch number takes precedence over the ingest sequence number when ranking duplicates.
    """
    raw = bronze.select(*BRONZE.schema.names).withColumn(BATCH_COLUMN, F.lit(0))
    return build_batch_candidates(
        raw if merged_batches is None else raw.unionByName(merged_batches)
    )


def build_batch_candidates(deliveries: DataFrame) -> DataFrame:
    """Convert the valid raw records to stored Silver rows. The input must include ``BATCH_COLUMN``."""
    valid = cleaning.normalize_actors(cleaning.valid_deliveries(deliveries))
    return _with_metadata_columns(
        valid, F.when(F.col(BATCH_COLUMN) == 0, STORED).otherwise(INSERTED)
    )


def compute_control_totals(store: LayerStore) -> DataFrame:
    """Compute control totals for the Parquet and CSV copies of Silver and Gold. Totals match across complete copies."""
    control_columns = [
        EVENT_ID,
        "numarticles",
        F.col("eventrootcode").startswith("0").alias("zero_led"),
        "dateadded",
    ]
    totals_per_copy = [
        read(layer)
        .select(*control_columns)
        .agg(
            F.lit(layer.name).alias("layer"),
            F.lit(file_format).alias("file_format"),
            F.count("*").alias("nb_rows"),
            F.count_distinct(EVENT_ID).alias("nb_ids"),
            F.zeroifnull(F.sum("numarticles")).alias("articles_total"),
            F.count_if("zero_led").alias("zero_led_roots"),
            F.min("dateadded").alias("first_added"),
            F.max("dateadded").alias("last_added"),
        )
        for layer in (SILVER, GOLD)
        for file_format, read in (("parquet", store.read), ("csv", store.read_csv))
    ]
    return reduce(DataFrame.union, totals_per_copy)


def _with_metadata_columns(events: DataFrame, origin: Column | str) -> DataFrame:
    return events.withColumns(
        {"origin": F.lit(origin), MONTH_COLUMN: month_label("dateadded")}
    )
