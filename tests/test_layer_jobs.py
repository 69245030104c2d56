"""Tests for the layer pipeline and late-event jobs: run modes, reports and recovery after an interruption."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pressgauge.operators import cleaning, enrichment, overview
from pressgauge.plans import catch_up, late_events, layers, monthly
from pressgauge.sources import schemas
from pressgauge.sources.layers import (
    BRONZE,
    GOLD,
    MONTH_COLUMN,
    SILVER,
    LayerCopy,
    LayerStore,
)
from pressgauge.sources.warehouse import ExtractionSpec, Warehouse
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows

JANUARY, FEBRUARY, MARCH, APRIL = (
    {"dateadded": 20250015120000 + month * 10**8} for month in range(1, 5)
)


@pytest.fixture
def store(spark, tmp_path) -> LayerStore:
    return LayerStore(spark, str(tmp_path / "layers"))


@pytest.fixture
def warehouse(spark, awkward_dir) -> Warehouse:
    return Warehouse.at(spark, f"{awkward_dir}/world_events.parquet")


@pytest.fixture
def late_batch(spark, store):
    """Seed silver with events 1 to 3 and return a batch that resends 1, corrects 4 and contains 5 twice."""
    initial_df = samples.create_bronze_df(
        spark, JANUARY, FEBRUARY, MARCH, MARCH | {"actor1name": None}
    )
    store.write_parquet(SILVER, layers.build_silver_rows(initial_df))
    return samples.create_bronze_df(
        spark,
        FEBRUARY | {"globaleventid": 1, "ingest_seq": -1, "numarticles": 99},
        MARCH | {"globaleventid": 4},
        APRIL | {"globaleventid": 5, "numarticles": 7},
        APRIL | {"globaleventid": 5, "numarticles": 8},
    )


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def test_full_run_writes_matching_parquet_and_csv_and_is_idempotent(store, warehouse):
    first_run = layers.run_layers(store, warehouse)
    first_summary = first_run.result.toArrow()
    second_run = layers.run_layers(store, warehouse)

    assert_same_rows(second_run.result, first_summary)
    assert (
        second_run.audit == cleaning.quality_audit(warehouse.extract()).first().asDict()
    )
    assert [size.rows for size in second_run.sizes.values()] == [
        first_run.audit["rows_in"],
        *[first_run.audit["rows_out"]] * 2,
    ]
    for layer in (BRONZE, SILVER, GOLD):
        layer_files = list_data_files(store.parquet_path(layer)) - list_data_files(
            monthly.summary_path(store)
        )
        size_bytes = sum(path.stat().st_size for path in layer_files)
        assert second_run.sizes[layer.name].parquet_mb == size_bytes / 1e6
        assert_same_rows(store.read_csv(layer), store.read(layer).replace("", None))


def test_scan_over_budget_requires_confirmation(store, warehouse):
    with pytest.raises(layers.ScanNotConfirmedError):
        layers.run_layers(store, warehouse, extraction=ExtractionSpec(budget_gb=1e-6))
    assert not Path(store.root).exists()
    layers.check_budget(warehouse, ExtractionSpec(budget_gb=1e-6), confirmed=True)


def test_restart_requires_complete_bronze_before_writing(store):
    with pytest.raises(FileNotFoundError):
        layers.run_layers(store, mode="restart")
    samples.write_parquet(
        Path(store.parquet_path(BRONZE), "part-0.parquet"),
        samples.make_raw_events({}),
        schemas.BRONZE,
    )
    with pytest.raises(FileNotFoundError):
        layers.run_layers(store, mode="restart")
    assert [path.name for path in Path(store.root).iterdir()] == ["bronze"]


def test_restart_overwrites_partial_output_and_preserves_bronze(
    spark, store, warehouse
):
    store.write_parquet(BRONZE, warehouse.extract())
    bronze_files = list_data_files(store.parquet_path(BRONZE))
    # Simulate partial output from an interrupted write, in a month that is absent from the data.
    for output_dir in (
        Path(store.parquet_path(SILVER), "period=1999-01"),
        Path(store.csv_path(SILVER)),
    ):
        output_dir.mkdir(parents=True)
        (output_dir / "part-0").write_text('cut "off')

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        run = layers.run_layers(store, mode="restart")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")

    control_totals = collect_sorted_rows(
        layers.compute_control_totals(store).drop("layer", "file_format")
    )
    assert len(control_totals) == 4 and len(set(control_totals)) == 1
    assert control_totals[0][:2] == (run.audit["rows_out"],) * 2
    assert list_data_files(store.parquet_path(BRONZE)) == bronze_files


def test_merge_preserves_existing_events_and_files_and_is_idempotent(store, late_batch):
    files_before = list_data_files(store.root)
    expected = [
        (1, 2, "stored"),
        (2, 2, "stored"),
        (3, 2, "stored"),
        (4, 2, "inserted"),
        (5, 7, "inserted"),
    ]
    for _ in range(2):
        merged_df = late_events.merge_late_events(store, late_batch)
        assert (
            collect_sorted_rows(merged_df, "globaleventid", "numarticles", "origin")
            == expected
        )
    assert files_before < list_data_files(store.root)


def test_rerun_completes_interrupted_merge_in_silver_and_gold(
    store, late_batch, monkeypatch
):
    store.write_parquet(GOLD, enrichment.to_gold(store.read(SILVER)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(LayerCopy, "append", None)
        late_events.merge_late_events(store, late_batch)
    store.copy(SILVER).append(
        layers.build_silver_rows(late_batch.filter("globaleventid = 4"), "inserted")
    )

    late_events.merge_late_events(store, late_batch)

    assert collect_sorted_rows(store.read(SILVER), "globaleventid") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert_same_rows(store.read(GOLD), enrichment.to_gold(store.read(SILVER)))


def test_merge_ignores_uncommitted_files_from_killed_job(store, late_batch):
    # Simulate what Hadoop's output committer leaves behind when the tasks have committed but the job has not.
    task_output_path = (
        f"{store.parquet_path(SILVER)}/_temporary/0/task_202501010000_0001_m_000000"
    )
    inserted_df = layers.build_silver_rows(
        late_batch.filter("globaleventid = 5"), "inserted"
    )
    inserted_df.write.parquet(task_output_path, partitionBy=MONTH_COLUMN)

    merged_df = late_events.merge_late_events(store, late_batch)

    assert collect_sorted_rows(merged_df, "globaleventid") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_summary_refresh_rewrites_only_affected_partitions(store, late_batch):
    monthly.store_monthly_summary(store)
    untouched_files = {
        path
        for path in list_data_files(monthly.summary_path(store))
        if "period=2025-03" not in str(path)
    }
    for _ in range(2):
        late_events.merge_late_events(store, late_batch)
        summary_df = monthly.refresh_monthly_summary(store)
        actions = [
            action
            for _, action in collect_sorted_rows(summary_df, "period", "row_action")
        ]
        assert actions == ["kept", "kept", "updated", "inserted"]
        assert_same_rows(
            summary_df.drop("row_action"),
            overview.monthly_summary(store.read_stored(SILVER)),
        )
    assert len(untouched_files) == 2 and untouched_files < list_data_files(
        monthly.summary_path(store)
    )


def test_rebuilding_silver_invalidates_monthly_summary(spark, store, late_batch):
    monthly.store_monthly_summary(store)
    store.write_parquet(
        SILVER,
        layers.build_silver_rows(
            samples.create_bronze_df(spark, JANUARY | {"numarticles": 50})
        ),
    )
    assert collect_sorted_rows(
        monthly.refresh_monthly_summary(store), "period", "articles_total"
    ) == [("2025-01", 50)]


def test_files_per_partition_depend_on_data_size_not_task_count(spark, store):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    bronze_df = samples.create_bronze_df(session, JANUARY).withColumn(
        "globaleventid", F.explode(F.sequence(F.lit(1), F.lit(9000)))
    )
    silver_df = layers.build_silver_rows(
        bronze_df.withColumn(
            "dateadded", F.expr("dateadded + if(globaleventid > 8900, 1e8BD, 0)")
        )
    )

    def write_and_count_files() -> list[int]:
        store.write_parquet(SILVER, silver_df)
        return [
            len(list_data_files(f"{store.parquet_path(SILVER)}/period=2025-0{month}"))
            for month in (1, 2)
        ]

    assert write_and_count_files() == [1, 1]
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    large_month_file_count, small_month_file_count = write_and_count_files()
    assert 1 < large_month_file_count < 20 and small_month_file_count == 1


def test_quarantine_preserves_raw_values_and_lists_all_rejection_reasons(spark, store):
    invalid_row = {
        "globaleventid": 1,
        "actor1name": None,
        "dateadded": 0,
        "eventcode": "2042",
        "avgtone": 99.0,
    }
    valid_row = {"globaleventid": 1, "ingest_seq": 2}
    incomplete_row = {"eventcode": None, "goldsteinscale": samples.NAN}
    quarantine_df = layers.build_quarantine(
        store,
        samples.create_bronze_df(
            spark,
            invalid_row,
            valid_row,
            valid_row,
            {"globaleventid": 1},
            incomplete_row,
            {},
        ),
    )
    assert collect_sorted_rows(
        quarantine_df, "ingest_seq", "avgtone", "dropped_rows", "reasons", "kept_seq"
    ) == [
        (1, 99.0, 1, ["missing_actor1", "invalid_dateadded", "code_out_of_range"], 2),
        (2, 0.5, 1, ["duplicate"], 2),
        (4, 0.5, 1, ["duplicate"], 2),
        (5, 0.5, 1, ["unreadable_code", "missing_impact"], None),
    ]


@pytest.mark.parametrize("stopped", [False, True])
def test_catch_up_matches_full_rebuild_even_after_interruption(
    spark, store, tmp_path, monkeypatch, stopped
):
    late_partition = {"partition_date": date(2026, 1, 3)}
    redelivered_row = APRIL | late_partition | {"globaleventid": 7, "ingest_seq": 7}
    superseding_row = MARCH | late_partition | {"globaleventid": 1, "ingest_seq": 0}
    revised_row = late_partition | {"globaleventid": 3}
    null_partition_row = {"partition_date": None}
    rows = samples.make_raw_events(
        JANUARY,
        JANUARY,
        FEBRUARY,
        superseding_row,
        revised_row,
        null_partition_row,
        redelivered_row,
        redelivered_row,
    )
    warehouse = Warehouse.at(
        spark,
        samples.write_parquet(tmp_path / "world.parquet", rows, schemas.WAREHOUSE),
    )
    with pytest.raises(FileNotFoundError, match="no record"):
        catch_up.catch_up_layers(store, warehouse)
    layers.run_layers(store, warehouse)
    february_files = list_data_files(f"{store.parquet_path(GOLD)}/period=2025-02")

    if stopped:
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(LayerCopy, "append", None)
            catch_up.catch_up_layers(store, warehouse)
    report = catch_up.catch_up_layers(store, warehouse)

    if not stopped:
        assert report == catch_up.CatchUpResult(
            [late_partition["partition_date"]], {"bronze": 4, "silver": 1, "gold": 1}
        )
        assert february_files < list_data_files(store.root)
    bronze_df = warehouse.extract(ExtractionSpec(end=date(2027, 1, 1)))
    silver_df = cleaning.to_silver(bronze_df)
    for layer, expected_df in (
        (BRONZE, bronze_df),
        (SILVER, silver_df),
        (GOLD, enrichment.to_gold(silver_df)),
    ):
        assert_same_rows(store.read(layer), expected_df)
        assert_same_rows(store.read_csv(layer), expected_df)
    summary_df = monthly.read_monthly_summary(store).drop("row_action")
    assert_same_rows(summary_df, overview.monthly_summary(store.read(GOLD)))
    files_before = list_data_files(store.root)
    assert (
        catch_up.catch_up_layers(store, warehouse).load_days == []
        and list_data_files(store.root) == files_before
    )
