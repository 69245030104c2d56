"""Tests that a store's codebook persists across jobs and that compaction rewrites files without changing rows."""

import shutil
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from pressgauge import cli
from pressgauge.execution import run_concurrently
from pressgauge.plans import (
    backfill,
    catch_up,
    compaction,
    late_events,
    layers,
    repair,
    rewording,
    withdrawal,
)
from pressgauge.queries import layers as queries
from pressgauge.queries import layers_sql
from pressgauge.sources import schemas
from pressgauge.sources.codebook import (
    DEFAULT_CODEBOOK,
    MAX_LITERAL_ENTRIES,
    Codebook,
    StoredCodebook,
)
from pressgauge.sources.layers import GOLD, PARQUET, SILVER, LayerCopy, LayerStore
from pressgauge.sources.warehouse import Warehouse
from pressgauge.sources.wording import GoldCodebookStore, CodebookMismatchError
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.stores import (
    read_store_contents,
    copy_store,
    list_layer_files,
    snapshot_after_each_write,
)
from tests.test_layer_updates import make_raw_event, served_events

# The batch adds a second file to the January partition and creates the March partition. February is never modified.
INITIAL_LOAD = [make_raw_event(1, 11, 1, actor2name=""), make_raw_event(2, 12, 2)]
BATCH = [
    make_raw_event(3, 21, 1, actiongeo_fullname='Two\n"lines"'),
    make_raw_event(4, 22, 3),
]


class Own(Codebook):
    gold_labels = dict.fromkeys(DEFAULT_CODEBOOK.gold_labels, "Own")
    source_markers = {"language": {"anglophone": ["example", "other"]}}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    rows = samples.make_raw_events(
        *INITIAL_LOAD, make_raw_event(5, 13, 12, partition_date=date(2026, 1, 2))
    )
    path = tmp_path_factory.mktemp("world") / "world.parquet"
    return Warehouse.at(spark, samples.write_parquet(path, rows, schemas.WAREHOUSE))


@pytest.fixture(scope="module")
def start(spark, warehouse, tmp_path_factory) -> LayerStore:
    """Build a baseline store with a custom codebook, then merge a batch without passing it. Tests work on copies."""
    store = LayerStore(spark, str(tmp_path_factory.mktemp("store")))
    layers.run_layers(store, warehouse, codebook=Own())
    late_events.merge_late_events(store, samples.create_bronze_df(spark, *BATCH))
    return store


@pytest.fixture
def store(start, tmp_path) -> LayerStore:
    return copy_store(start, tmp_path / "store")


def read_gold_labels(store: LayerStore) -> set[tuple]:
    return set(
        collect_sorted_rows(
            store.read(GOLD).union(store.read_csv(GOLD)),
            "pilier_label",
            "media_lang_group",
        )
    )


def list_all_paths(store: LayerStore) -> set[Path]:
    return set(Path(store.root).rglob("*"))


def test_jobs_default_to_persisted_codebook_even_when_gold_is_missing(store, warehouse):
    assert catch_up.catch_up_layers(store, warehouse).rows_added["gold"] == 1
    assert (
        read_gold_labels(store) == {("Own", "anglophone")}
        and repair.check_layers(store).filter("damaged").isEmpty()
    )
    contents_before = read_store_contents(store)
    for job in (repair.repair_layers, partial(layers.run_layers, mode="restart")):
        shutil.rmtree(Path(store.root, "gold"))
        job(store)
        assert read_store_contents(store) == contents_before


def test_incremental_jobs_reject_mismatched_codebook(spark, store, warehouse):
    paths_before = list_all_paths(store)
    for job, job_arg in (
        (catch_up.catch_up_layers, warehouse),
        (backfill.backfill_layers, warehouse),
        (
            late_events.merge_late_events,
            samples.create_bronze_df(spark, make_raw_event(6, 30, 4)),
        ),
        (withdrawal.withdraw_batch, 1),
    ):
        with pytest.raises(CodebookMismatchError):
            job(store, job_arg, DEFAULT_CODEBOOK)
    assert list_all_paths(store) == paths_before


def test_codebook_comparison_ignores_order_duplicates_and_lookups_unused_by_gold(store):
    class EquivalentCodebook(Own):
        actor_types = {"GOV": "State"}
        source_markers = {
            "origin": {"Nationale": [".tg"]},
            "language": {"anglophone": ["other", "example", "other"]},
        }

    assert isinstance(
        GoldCodebookStore(store).agreed(EquivalentCodebook()), EquivalentCodebook
    )


def test_large_codebook_persists_after_source_deletion_and_can_be_restored_from_backup(
    spark, store, tmp_path
):
    names = [f"outlet{i}" for i in range(MAX_LITERAL_ENTRIES)]
    markers = [
        {"marker": name, "rule_set": "language", "media_group": "francophone"}
        for name in (*names, "example")
    ]
    codes = [
        {"root_code": code, "gold_label": "Large", "serving_label": "-"}
        for code in (*names, *Own.gold_labels)
    ]
    source_dir = samples.write_data_dir(
        tmp_path / "source", {"source_markers": markers, "root_codes": codes}
    )
    backup_dir = shutil.copytree(source_dir, tmp_path / "spare")
    rewording.reword_gold(store, StoredCodebook(spark, source_dir))
    shutil.rmtree(source_dir)
    late_events.merge_late_events(
        store, samples.create_bronze_df(spark, make_raw_event(6, 30, 4))
    )
    assert read_gold_labels(store) == {("Large", "francophone")} and (
        6,
        30,
    ) in served_events(store)

    shutil.rmtree(Path(store.root, "dictionaries"))
    with pytest.raises(FileNotFoundError, match="is lost"):
        repair.check_layers(store)
    assert rewording.reword_gold(
        store, StoredCodebook(spark, str(backup_dir))
    ).isEmpty()
    assert GoldCodebookStore(store).codebook().marker_table.count() == len(markers)


def test_relabeling_updates_rows_written_to_only_one_copy_by_interrupted_merge(
    spark, store, monkeypatch
):
    original_append = LayerCopy.append

    def fail_on_gold_parquet(layer_copy: LayerCopy, df) -> None:
        if (layer_copy.layer, layer_copy.file_format) == (GOLD, PARQUET):
            raise InterruptedError
        original_append(layer_copy, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LayerCopy, "append", fail_on_gold_parquet)
        late_events.merge_late_events(
            store, samples.create_bronze_df(spark, make_raw_event(6, 30, 4))
        )
    rewording.reword_gold(store, DEFAULT_CODEBOOK)
    assert read_gold_labels(store) == {("Consultation", "autre")} and (
        6,
        30,
    ) in served_events(store)


def test_next_job_completes_relabeling_interrupted_before_first_partition(
    spark, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(rewording.updates, "replace_months", lambda *_: 1 / 0)
        rewording.reword_gold(store, DEFAULT_CODEBOOK)
    late_events.merge_late_events(
        store, samples.create_bronze_df(spark, make_raw_event(6, 30, 4))
    )
    assert (
        read_gold_labels(store) == {("Consultation", "autre")}
        and GoldCodebookStore(store).unfinished_job() is None
    )


def test_rebuild_interrupted_during_codebook_change_must_be_rerun(
    store, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LayerStore, "copy_to_csv", lambda *_: 1 / 0)
        layers.build_gold(store, store.read(SILVER), DEFAULT_CODEBOOK)
    with pytest.raises(FileNotFoundError, match="run the rebuild again"):
        catch_up.catch_up_layers(store, warehouse)
    layers.build_gold(store, store.read(SILVER))
    assert (
        read_gold_labels(store) == {("Consultation", "autre")}
        and GoldCodebookStore(store).unfinished_job() is None
    )


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_any_interruption(
    store, tmp_path
):
    contents_before = read_store_contents(store)
    events_before = served_events(store)
    files_before = list_layer_files(store)
    reports = []
    snapshots = snapshot_after_each_write(
        store,
        lambda target_store: reports.append(compaction.compact_layers(target_store)),
        tmp_path,
    )
    expected_per_copy = [
        ("2025-01", True, 2, 1),
        ("2025-02", False, 1, 1),
        ("2025-03", False, 1, 1),
    ]
    assert collect_sorted_rows(
        reports[0], "period", "compacted", "files_before", "files_after"
    ) == sorted(4 * expected_per_copy)
    untouched_files = {
        path for path in files_before if not path.parent.name.endswith("2025-01")
    }
    assert list_layer_files(store) & files_before == untouched_files

    snapshot_events = run_concurrently(
        store.spark, *(partial(served_events, snapshot) for snapshot in snapshots)
    )
    assert None in snapshot_events and all(
        events in (None, events_before) for events in snapshot_events
    )
    run_concurrently(
        store.spark,
        *(partial(compaction.compact_layers, snapshot) for snapshot in snapshots),
    )
    for snapshot in (store, *snapshots):
        assert (
            read_store_contents(snapshot) == contents_before
            and untouched_files < list_layer_files(snapshot)
            and len(list_layer_files(snapshot, "2025-01")) == 4
        )
        assert snapshot.has(SILVER) and snapshot.has(GOLD)
    assert list_layer_files(snapshots[-1]) == list_layer_files(store)


def test_compaction_skips_partitions_with_large_average_file_size(store):
    paths_before = list_all_paths(store)
    assert (
        compaction.compact_layers(store, small_bytes=1000).filter("compacted").isEmpty()
    )
    assert list_all_paths(store) == paths_before


@pytest.mark.parametrize(
    "folder", ["silver/parquet/period=2025-01", "gold/csv/month=2025-01"]
)
def test_compaction_does_not_propagate_corruption_between_copies(store, folder):
    next(Path(store.root, folder).glob("part-*")).unlink()
    paths_before = list_all_paths(store)
    with pytest.raises(compaction.CopyMismatchError, match="2025-01"):
        compaction.compact_layers(store)
    assert list_all_paths(store) == paths_before


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_compacted_copies_contain_merged_events(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    report_df = queries.compact_layers(spark, input_dir)
    expected_totals = run_sql(layers_sql.MERGED_MONTHLY_TOTALS, input_dir)
    assert_same_rows(report_df.select(expected_totals.column_names), expected_totals)
    file_counts = set(
        collect_sorted_rows(report_df, "compacted", "files_before", "files_after")
    )
    assert file_counts <= {(True, 2, 1), (False, 1, 1)} and (
        (True, 2, 1) in file_counts
    ) == (tables != "empty_dir")


def test_cli_maintenance_commands(spark, store, awkward_dir):
    def run_cli(command: str) -> int:
        return cli.main([*command.split(), "--store", store.root], spark)

    paths_before = list_all_paths(store)
    assert [
        run_cli("compact --check-only"),
        run_cli(f"--dictionaries {awkward_dir} withdraw --number 1"),
    ] == [0, 1]
    assert (
        cli.main(["compact", "--store", f"{store.root}/absent"], spark) == 1
        and list_all_paths(store) == paths_before
    )
    assert [run_cli("compact"), run_cli("repair")] == [0, 0]
    assert len(list_layer_files(store, "2025-01")) == 4 and read_gold_labels(store) == {
        ("Own", "anglophone")
    }
