"""Tests that merges, scheduled loads, restarts and repairs are consistent, rewrite few partitions and are resumable."""

import shutil
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pressgauge.execution import run_concurrently
from pressgauge.plans import catch_up, late_events, layers, repair
from pressgauge.sources import schemas
from pressgauge.sources.deliveries import RawEventStore
from pressgauge.sources.journal import Journal
from pressgauge.sources.layers import CSV, GOLD, SILVER, LayerStore, read_gold
from pressgauge.sources.warehouse import Warehouse
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.stores import (
    read_store_contents,
    copy_store,
    list_layer_files,
    snapshot_after_each_write,
)


def make_raw_event(event_id: int, number: int, month: int, **overrides) -> dict:
    return {
        "globaleventid": event_id,
        "ingest_seq": number,
        "dateadded": 20250015120000 + month * 10**8,
    } | overrides


INITIAL_LOAD = [
    make_raw_event(1, 11, 1),
    make_raw_event(2, 12, 1),
    make_raw_event(3, 13, 2, actor2name=""),
    make_raw_event(4, 14, 3),
]

# The late batch resends event 1 and adds events 5 and 6.
LATE_BATCH = [
    make_raw_event(1, 1, 2),
    make_raw_event(5, 21, 2),
    make_raw_event(6, 22, 4),
    make_raw_event(6, 23, 5),
]

# The new daily load moves event 1 out of January and event 4 out of March (leaving it empty), supersedes the merged
# event 6, resends event 3 with no effect, and delivers event 7 twice.
NEW_LOAD = [
    make_raw_event(1, 2, 4),
    make_raw_event(4, 3, 5),
    make_raw_event(6, 31, 4),
    make_raw_event(3, 32, 5),
    *[make_raw_event(7, 33, 5)] * 2,
]

MERGED_EVENTS = [(1, 11), (2, 12), (3, 13), (4, 14), (5, 21), (6, 22)]
FINAL_EVENTS = [(1, 2), (2, 12), (3, 13), (4, 3), (5, 21), (6, 31), (7, 33)]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    rows = samples.make_raw_events(
        *INITIAL_LOAD, *(row | {"partition_date": date(2026, 1, 3)} for row in NEW_LOAD)
    )
    path = samples.write_parquet(
        tmp_path_factory.mktemp("world") / "world.parquet", rows, schemas.WAREHOUSE
    )
    return Warehouse.at(spark, path)


@pytest.fixture(scope="module")
def jobs(spark, warehouse) -> dict:
    return {
        "merge": partial(
            late_events.merge_and_summarize,
            batch=samples.create_bronze_df(spark, *LATE_BATCH),
        ),
        "catch-up": partial(catch_up.catch_up_layers, warehouse=warehouse),
    }


@pytest.fixture(scope="module")
def history(spark, warehouse, jobs, tmp_path_factory) -> dict[str, list[LayerStore]]:
    """Return snapshots of one store during a merge and then a catch-up, keyed by job. Tests modify only copies."""
    store = LayerStore(spark, str(tmp_path_factory.mktemp("store")))
    layers.run_layers(store, warehouse)
    return {
        name: snapshot_after_each_write(store, job, tmp_path_factory.mktemp(name))
        for name, job in jobs.items()
    }


@pytest.fixture
def store(history, tmp_path) -> LayerStore:
    return copy_store(history["catch-up"][-1], tmp_path / "store")


def served_events(store: LayerStore) -> list[tuple] | None:
    try:
        return collect_sorted_rows(
            read_gold(store.spark, store.parquet_path(GOLD), True),
            "globaleventid",
            "ingest_seq",
        )
    except FileNotFoundError:
        return None


def get_single_file(store: LayerStore, partition_dir: str) -> Path:
    (path,) = Path(store.root, partition_dir).glob("part-*")
    return path


def test_journal_returns_latest_entry_at_any_length(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == {}
    for number in range(18):
        journal.add({"number": number})
        assert (len(journal), journal.latest()) == (number + 1, {"number": number})


def test_jobs_keep_parquet_and_csv_in_sync_and_preserve_unaffected_partitions(history):
    merged_store = history["merge"][-1]
    final_store = history["catch-up"][-1]
    assert (served_events(merged_store), served_events(final_store)) == (
        MERGED_EVENTS,
        FINAL_EVENTS,
    )
    for snapshot in (merged_store, final_store):
        for layer in (SILVER, GOLD):
            assert_same_rows(
                snapshot.read_csv(layer), snapshot.read(layer).replace("", None)
            )
    assert list_layer_files(history["merge"][0]) < list_layer_files(merged_store)
    assert all(
        list_layer_files(merged_store, partition)
        == list_layer_files(final_store, partition)
        != set()
        for partition in ("2025-02", "first")
    )
    assert not [
        partition_dir
        for partition_dir in read_store_contents(final_store)
        if "2025-03" in partition_dir
    ]


@pytest.mark.parametrize("job", ["merge", "catch-up"])
def test_interrupted_job_never_exposes_partial_gold_and_completes_on_rerun(
    spark, history, jobs, job, tmp_path
):
    snapshots = [
        copy_store(snapshot, tmp_path / str(i))
        for i, snapshot in enumerate(history[job])
    ]
    snapshot_events = run_concurrently(
        spark, *(partial(served_events, snapshot) for snapshot in snapshots)
    )
    assert (
        len(snapshots) > 10
        and None in snapshot_events
        and all(
            events in (None, snapshot_events[0], snapshot_events[-1])
            for events in snapshot_events
        )
    )

    untouched_files = list_layer_files(snapshots[0]) & list_layer_files(
        snapshots[-1]
    ) - list_layer_files(snapshots[0], "from-*")
    run_concurrently(spark, *(partial(jobs[job], snapshot) for snapshot in snapshots))
    for snapshot in snapshots:
        assert (
            read_store_contents(snapshot) == read_store_contents(history[job][-1])
            and untouched_files <= list_layer_files(snapshot)
            and snapshot.has(GOLD)
        )
        assert len(list(Path(snapshot.root, "merged").iterdir())) == 1


def test_rerun_restores_partition_lost_during_interrupted_overwrite(
    history, jobs, tmp_path
):
    interrupted_store = copy_store(
        next(snapshot for snapshot in history["catch-up"] if not snapshot.has(GOLD)),
        tmp_path / "store",
    )
    shutil.rmtree(Path(interrupted_store.root, "silver/parquet/period=2025-01"))
    jobs["catch-up"](interrupted_store)
    assert read_store_contents(interrupted_store) == read_store_contents(
        history["catch-up"][-1]
    )


def test_restart_preserves_merged_events_until_batches_are_cleared(store):
    contents_before = read_store_contents(store)
    run = layers.run_layers(store, mode="restart")
    assert read_store_contents(store) == contents_before and (
        run.audit["rows_out"],
        run.sizes["silver"].rows,
    ) == (6, 7)
    RawEventStore(store).forget_batches()
    layers.run_layers(store, mode="restart")
    assert served_events(store) == [event for event in FINAL_EVENTS if event != (5, 21)]


def test_repair_detects_each_corruption_type_and_recovers_from_any_interruption(
    spark, store, tmp_path, jobs
):
    expected_contents = read_store_contents(store)
    # Simulate corruption: a missing partition, a missing record, an extra partition, swapped columns and invalid Parquet.
    shutil.rmtree(Path(store.root, "silver/parquet/period=2025-02"))
    csv_file = get_single_file(store, "silver/csv/month=2025-01")
    csv_file.with_name(f".{csv_file.name}.crc").unlink()
    csv_file.write_text(csv_file.read_text().splitlines()[0] + "\nnot,a,record\n")
    january_df = store.read(GOLD).filter("period = '2025-01'")
    store.copy(GOLD, CSV).append(january_df.withColumn("period", F.lit("1999-01")))
    swapped_columns = {
        "actor2name": F.col("actor2countrycode"),
        "actor2countrycode": F.col("actor2name"),
    }
    store.copy(GOLD).replace(january_df.withColumns(swapped_columns), ["2025-01"])
    Path(store.root, "gold/parquet/period=2025-04/part-junk.parquet").write_text("junk")
    untouched_files = list_layer_files(store, "2025-05") | list_layer_files(store, "f*")

    reports = []
    snapshots = snapshot_after_each_write(
        store,
        lambda target_store: reports.append(repair.repair_layers(target_store)),
        tmp_path,
    )

    assert collect_sorted_rows(reports[0].filter("repaired").drop("repaired")) == [
        ("gold", "csv", "1999-01", 1, 0, 1, 0, None),
        ("gold", "parquet", "2025-01", 1, 1, 1, 1, 0.5),
        ("gold", "parquet", "2025-04", 2, 0, 0, 2, 0.5),
        ("silver", "csv", "2025-01", 1, 1, 1, 1, 0.5),
        ("silver", "parquet", "2025-02", 0, 2, 0, 2, 0.5),
    ]
    with pytest.raises(FileNotFoundError, match="run the repair again"):
        jobs["catch-up"](snapshots[2])
    rerun_reports = run_concurrently(
        spark, *(partial(repair.repair_layers, snapshot) for snapshot in snapshots)
    )
    assert rerun_reports[-1].filter("repaired").isEmpty() and list_layer_files(
        snapshots[-1]
    ) == list_layer_files(store)
    assert all(
        read_store_contents(snapshot) == expected_contents
        and untouched_files < list_layer_files(snapshot)
        and snapshot.has(GOLD)
        for snapshot in snapshots
    )


def test_repair_restores_missing_layer_and_completes_interrupted_update(
    history, tmp_path
):
    interrupted_store = copy_store(
        next(snapshot for snapshot in history["catch-up"] if not snapshot.has(GOLD)),
        tmp_path / "store",
    )
    shutil.rmtree(Path(interrupted_store.root, "gold"))
    repair.repair_layers(interrupted_store)
    assert (
        read_store_contents(interrupted_store)
        == read_store_contents(history["catch-up"][-1])
        and served_events(interrupted_store) == FINAL_EVENTS
    )


@pytest.mark.parametrize("lost", ["bronze", "bronze/parquet/load=first", "merged"])
def test_rebuild_fails_without_writing_when_raw_data_is_incomplete(store, lost):
    shutil.rmtree(Path(store.root, lost))
    paths_before = set(Path(store.root).rglob("*"))
    for rebuild in (repair.repair_layers, partial(layers.run_layers, mode="restart")):
        with pytest.raises(FileNotFoundError, match=lost):
            rebuild(store)
    assert set(Path(store.root).rglob("*")) == paths_before


def test_append_rejects_unpartitioned_copy(store):
    gold_df = store.read(GOLD)
    gold_df.write.mode("overwrite").csv(store.csv_path(GOLD))
    with pytest.raises(ValueError, match="no folder per month"):
        store.copy(GOLD, CSV).append(gold_df)
