"""Read the warehouse table of raw events from all countries and extract a single country's events."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.sources import catalog_files, files, schemas
from pressgauge.sources.file_columns import (
    validate_file_columns,
    with_sentinel_defaults,
)
from pressgauge.sources.schemas import LOAD_DAY


@dataclass(frozen=True)
class ExtractionSpec:
    """Extraction criteria: one country, with load days from ``start`` (inclusive) to ``end`` (exclusive)."""

    country: str = "BN"
    start: date = date(2025, 1, 1)
    end: date = date(2025, 12, 31)
    budget_gb: float = 0.5

    def in_range(self) -> Column:
        """Return the date range predicate. It uses the partition column directly to allow partition pruning."""
        load_day = F.col(LOAD_DAY)
        return (load_day >= self.start) & (load_day < self.end)

    def takes(self) -> Column:
        """Return a predicate for rows in the date range and country with a Goldstein score and at least one article."""
        is_valid = F.col("goldsteinscale").isNotNull() & (F.col("numarticles") > 0)
        return (
            self.in_range()
            & (F.col("actiongeo_countrycode") == self.country)
            & is_valid
        )


@dataclass(frozen=True)
class Warehouse:
    """A Parquet table of raw events, optionally partitioned by its load day column."""

    spark: SparkSession
    path: str
    by_load_day: bool
    clustering_fields: tuple[str, ...] = ()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Open the table stored at ``path``."""
        if not files.exists(spark, path):
            raise FileNotFoundError(f"no warehouse table at {path}")
        return cls(
            spark, path, by_load_day=bool(files.matching(spark, f"{path}/{LOAD_DAY}=*"))
        )

    @staticmethod
    def named(spark: SparkSession, table: str) -> "CatalogWarehouse":
        """Open the file-based table registered as ``table`` in the session catalog."""
        if not spark.catalog.tableExists(table):
            raise FileNotFoundError(f"the catalog has no table {table}")
        describe_df = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
        )
        metadata = json.loads(describe_df.first()[0])
        clustering_columns = tuple(
            metadata.get("clustering_columns") or metadata.get("bucket_columns") or ()
        )
        partition_columns = [
            name.lower() for name in metadata.get("partition_columns", ())
        ]
        schemas.require_columns(
            spark.table(table), schemas.WAREHOUSE.names, f"the table {table}"
        )
        catalog_args = (table, metadata["provider"].lower())
        return CatalogWarehouse(
            spark,
            metadata["location"],
            LOAD_DAY in partition_columns,
            clustering_columns,
            *catalog_args,
        )

    @classmethod
    def store(cls, events: DataFrame, folder: str) -> Self:
        """Write events to ``folder/warehouse``, partitioned by load day."""
        path = f"{folder}/warehouse"
        files.write_table(events, path, LOAD_DAY)
        return cls(events.sparkSession, path, by_load_day=True)

    def rows(self) -> DataFrame:
        """Read the full table without validating its files."""
        return self.spark.read.schema(schemas.WAREHOUSE).parquet(self.path)

    def listing(self) -> DataFrame:
        """List the ``path``, ``length`` and load day of each data file. The day is null for unpartitioned tables."""
        files_df = self._data_files()
        load_day = (
            F.col(LOAD_DAY)
            if LOAD_DAY in schemas.column_types(files_df)
            else F.lit(None)
        )
        return files_df.withColumn(LOAD_DAY, load_day.cast("date"))

    def check_columns(self, extraction: ExtractionSpec) -> None:
        """Raise if any file scanned by the extraction is missing a column."""
        files.check_columns(
            self.spark, self.path, schemas.WAREHOUSE, self._scanned(extraction)
        )

    def extract(
        self,
        extraction: ExtractionSpec = ExtractionSpec(),
        load_days: Sequence[date] | None = None,
    ) -> DataFrame:
        """Return the country's events that have a Goldstein score and at least one article, with values unchanged.

        ``load_days`` restricts the result to specific days within the extraction's date range.
        """
        self.check_columns(extraction)
        df = (
            self.rows()
            if load_days is None
            else self.rows().filter(F.col(LOAD_DAY).isin(list(load_days)))
        )
        return (
            df.filter(extraction.takes())
            .select(*schemas.BRONZE.names)
            .to(schemas.BRONZE)
        )

    def load_days(self, since: date) -> list[date]:
        """Return the sorted, distinct load days that have rows, on or after ``since``."""
        return sorted(
            self.rows()
            .filter(F.col(LOAD_DAY) >= since)
            .agg(F.collect_set(LOAD_DAY))
            .first()[0]
        )

    def scan_volume(self, extraction: ExtractionSpec = ExtractionSpec()) -> DataFrame:
        """Return one row with the table's ``size_mb`` and the extraction's ``scan_gb``, using only file metadata.

        The scan size is an upper bound: it counts whole files in the partitions in range, or all files
        if the table is not partitioned by load day.
        """
        volume = self.listing().agg(
            F.bround(F.zeroifnull(F.sum("length")) / 1e6, 1).alias("size_mb"),
            (
                F.zeroifnull(F.sum(F.when(self._scanned(extraction), F.col("length"))))
                / 1e9
            ).alias("scan_gb"),
        )
        return volume.withColumn("over_budget", F.col("scan_gb") > extraction.budget_gb)

    def estimate(self, extraction: ExtractionSpec = ExtractionSpec()) -> DataFrame:
        """Return one row of table statistics and the extraction's scan estimate, without reading event columns."""
        daily_counts = self.rows().groupBy(LOAD_DAY).count()
        totals = daily_counts.agg(
            F.zeroifnull(F.sum("count")).alias("num_rows"),
            F.count_if(extraction.in_range()).alias("partitions_read"),
            F.zeroifnull(F.sum(F.when(extraction.in_range(), F.col("count")))).alias(
                "rows_read"
            ),
        )
        return totals.withColumn(
            "volume", self.scan_volume(extraction).select(F.struct("*")).scalar()
        ).select(
            F.lit(LOAD_DAY if self.by_load_day else None)
            .cast("string")
            .alias("partition_column"),
            F.lit("DAY" if self.by_load_day else None)
            .cast("string")
            .alias("partition_type"),
            F.lit(list(self.clustering_fields))
            .cast("array<string>")
            .alias("clustering_fields"),
            "num_rows",
            "volume.size_mb",
            "partitions_read",
            "rows_read",
            "volume.scan_gb",
            "volume.over_budget",
        )

    def account(self, extraction: ExtractionSpec = ExtractionSpec()) -> DataFrame:
        """Report storage statistics and extracted row and article counts for each non-empty load day."""
        load_day = F.coalesce(F.col(LOAD_DAY).cast("string"), F.lit("inconnu")).alias(
            "load_day"
        )
        is_outside_root = ~files.canonical_uri(F.col("path")).startswith(
            f"{files.canonical(self.spark, self.path)}/"
        )
        file_stats = self.listing().groupBy(load_day)
        file_stats = file_stats.agg(
            F.bool_or(is_outside_root).alias("stored_elsewhere"),
            F.sum("length").alias("size_bytes"),
        )
        in_range = F.coalesce(F.bool_or(extraction.in_range()), F.lit(False))
        daily_counts = (
            self.rows()
            .groupBy(load_day)
            .agg(F.count("*").alias("num_rows"), in_range.alias("in_range"))
        )
        extracted = self.rows().filter(extraction.takes()).groupBy(load_day)
        extracted = extracted.agg(
            F.count("*").alias("rows_extracted"),
            F.sum("numarticles").alias("articles_extracted"),
        )
        report = (
            daily_counts.join(file_stats, "load_day", "left")
            .join(extracted, "load_day", "left")
            .fillna(0, extracted.columns[1:])
        )
        return report.select(
            "load_day",
            "stored_elsewhere",
            "num_rows",
            "size_bytes",
            "in_range",
            *extracted.columns[1:],
        )

    def _data_files(self) -> DataFrame:
        return files.list_data_files(self.spark, self.path)

    def _scanned(self, extraction: ExtractionSpec) -> Column:
        return extraction.in_range() if self.by_load_day else F.lit(True)


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse):
    """A warehouse ``table`` read through the catalog, so its partitions can have any location or file format.

    All partitions are fetched from the catalog in one request, regardless of their number.
    """

    table: str = ""
    file_format: str = "parquet"

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def check_columns(self, extraction: ExtractionSpec) -> None:
        if self.file_format in ("parquet", "orc"):
            df_with_sentinels = catalog_files.read_with_schema(
                self.spark, self.table, with_sentinel_defaults(schemas.BRONZE)
            )
            validate_file_columns(
                df_with_sentinels.filter(self._scanned(extraction)).select(
                    *schemas.BRONZE.names
                )
            )

    def _data_files(self) -> DataFrame:
        return catalog_files.list_files(self.spark, self.table)
