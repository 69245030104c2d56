"""Tests that backfills, batch withdrawals and relabeling match a full rebuild, rewrite few partitions and are resumable."""

import shutil
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from pressgauge import cli
from pressgauge.execution import run_concurrently
from pressgauge.operators import joins
from pressgauge.plans import (
    backfill,
    late_events,
    layers,
    repair,
    rewording,
    withdrawal,
)
from pressgauge.sources import files, schemas
from pressgauge.sources.codebook import (
    DEFAULT_CODEBOOK,
    MAX_LITERAL_ENTRIES,
    Codebook,
    StoredCodebook,
)
from pressgauge.sources.deliveries import RawEventStore
from pressgauge.sources.layers import BRONZE, GOLD, LayerCopy, LayerStore, read_gold
from pressgauge.sources.warehouse import Warehouse
from tests import samples
from tests.comparing import collect_sorted_rows
from tests.stores import (
    read_store_contents,
    copy_store,
    list_layer_files,
    snapshot_after_each_write,
)
from tests.test_layer_updates import make_raw_event, served_events

MARCH = date(2025, 3, 5)
JUNE = date(2025, 6, 1)
JULY = date(2025, 7, 1)

# No job should rewrite the September partition.
INITIAL_LOAD = [
    make_raw_event(1, 11, 1),
    make_raw_event(2, 12, 2, eventrootcode="18", actor2name=""),
    make_raw_event(3, 13, 3, sourceurl="https://www.Matin.example/a"),
    make_raw_event(9, 19, 9),
]

# These rows get their partition date after the initial load. They supersede January's only event, duplicate event 4,
# supersede the merged event 6 and redeliver an ingested row. The last two fall outside the extraction filters.
LATE_ARRIVALS = [
    make_raw_event(1, 2, 4, partition_date=JUNE),
    *[make_raw_event(4, 14, 4, partition_date=JULY)] * 2,
    make_raw_event(6, 15, 4, partition_date=JULY),
    INITIAL_LOAD[1] | {"partition_date": JULY},
    make_raw_event(10, 16, 4, partition_date=date(2026, 1, 3)),
    make_raw_event(11, 17, 4, partition_date=JULY, actiongeo_countrycode="TO"),
]

# Both batches contain event 5, with the same ingest_seq but in different months. Event 6 is the only event in June.
BATCHES = [
    [
        make_raw_event(2, 1, 5),
        make_raw_event(5, 21, 5),
        make_raw_event(6, 22, 6),
        make_raw_event(7, 23, 5, actor1name=None),
    ],
    [make_raw_event(5, 21, 7), make_raw_event(7, 24, 5), make_raw_event(8, 25, 8)],
]


class RevisedCodebook(Codebook):
    gold_labels = DEFAULT_CODEBOOK.gold_labels | {"18": 'Heurts, "graves"'}
    source_markers = {"language": {"francophone": ["matin"]}}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    events_df = samples.create_df(
        spark, samples.make_raw_events(*INITIAL_LOAD, *LATE_ARRIVALS), schemas.WAREHOUSE
    )
    return Warehouse.store(events_df, str(tmp_path_factory.mktemp("world")))


@pytest.fixture(scope="module")
def start(spark, tmp_path_factory) -> LayerStore:
    """Build a baseline store from the initial load and merge both batches. Tests work on copies of it."""
    rows = samples.make_raw_events(
        *INITIAL_LOAD, *(row | {"partition_date": None} for row in LATE_ARRIVALS)
    )
    path = samples.write_parquet(
        tmp_path_factory.mktemp("early") / "world.parquet", rows, schemas.WAREHOUSE
    )
    store = LayerStore(spark, str(tmp_path_factory.mktemp("store")))
    layers.run_layers(store, Warehouse.at(spark, path))
    for batch in BATCHES:
        late_events.merge_late_events(store, samples.create_bronze_df(spark, *batch))
    return store


@pytest.fixture
def store(start, tmp_path) -> LayerStore:
    return copy_store(start, tmp_path / "store")


def run_and_verify_recovery(
    store: LayerStore, job, work_dir: Path, codebook: Codebook = DEFAULT_CODEBOOK
) -> list[tuple]:
    """Run a job, verify that it recovers from an interruption after any write, and return its report rows.

    The job is rerun on a snapshot taken after each write, and every result must match a full rebuild.
    """
    untouched_files = list_layer_files(store, "2025-09") | list_layer_files(
        store, "first"
    )
    events_before = served_events(store)
    reports = []
    snapshots = snapshot_after_each_write(
        store, lambda target_store: reports.append(job(target_store)), work_dir
    )
    snapshot_events = run_concurrently(
        store.spark, *(partial(served_events, snapshot) for snapshot in snapshots)
    )
    assert None in snapshot_events and all(
        events in (None, events_before, snapshot_events[-1])
        for events in snapshot_events
    )

    rebuilt_store = copy_store(store, work_dir / "rebuilt")
    rebuild = partial(
        layers.run_layers, rebuilt_store, mode="restart", codebook=codebook
    )
    run_concurrently(
        store.spark, rebuild, *(partial(job, snapshot) for snapshot in snapshots)
    )
    for snapshot in (store, *snapshots):
        assert (
            read_store_contents(snapshot) == read_store_contents(rebuilt_store)
            and untouched_files < list_layer_files(snapshot)
            and snapshot.has(GOLD)
        )
    assert list_layer_files(snapshots[-1]) == list_layer_files(store)
    return collect_sorted_rows(reports[0])


def test_backfill_loads_rows_with_late_partition_dates(store, warehouse, tmp_path):
    expected_gaps = [(MARCH, 4, 0), (JUNE, 1, 1), (JULY, 2, 2)]
    assert collect_sorted_rows(backfill.find_gaps(store, warehouse)) == expected_gaps
    assert (
        run_and_verify_recovery(
            store, partial(backfill.backfill_layers, warehouse=warehouse), tmp_path
        )
        == expected_gaps
    )
    assert served_events(store) == [
        (1, 2),
        (2, 12),
        (3, 13),
        (4, 14),
        (5, 21),
        (6, 15),
        (7, 24),
        (8, 25),
        (9, 19),
    ]
    assert store.read_csv(BRONZE).count() == len(INITIAL_LOAD) + 4


def test_interrupted_backfill_resumes_original_window_and_next_backfill_creates_new_load(
    store, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(backfill.catch_up, "refine_load", lambda *_: 1 / 0)
        backfill.backfill_layers(store, warehouse, since=JULY)
    assert collect_sorted_rows(
        backfill.backfill_layers(store, warehouse, since=date(2025, 12, 1))
    ) == [(JULY, 3, 2)]
    assert {(1, 11), (4, 14)} < set(served_events(store))

    backfill.backfill_layers(store, warehouse)
    load_counts = collect_sorted_rows(store.read_stored(BRONZE).groupBy("load").count())
    assert [row_count for _, row_count in load_counts] == [
        3,
        1,
        4,
    ] and repair.check_layers(store).filter("damaged").isEmpty()


def test_withdrawal_falls_back_to_rows_from_next_batch(store, tmp_path):
    report = run_and_verify_recovery(
        store, partial(withdrawal.withdraw_batch, number=1), tmp_path
    )
    assert report == [("2025-05", 1, 0), ("2025-06", 1, 0), ("2025-07", 0, 1)]
    assert served_events(store) == [
        (1, 11),
        (2, 12),
        (3, 13),
        (5, 21),
        (7, 24),
        (8, 25),
        (9, 19),
    ]

    late_events.merge_late_events(
        store, samples.create_bronze_df(store.spark, *BATCHES[0])
    )
    assert [entry["rows"] for entry in RawEventStore(store).kept_batches()] == [3, 4]
    assert (6, 22) in served_events(store) and repair.check_layers(store).filter(
        "damaged"
    ).isEmpty()


def test_withdrawal_can_empty_partitions_with_broadcast_disabled(
    spark, store, monkeypatch, many_partitions
):
    events_before = served_events(store)
    for batch in (
        [make_raw_event(30, 50, 11)],
        [make_raw_event(30, ingest_seq, 12) for ingest_seq in range(51, 400)],
    ):
        late_events.merge_late_events(store, samples.create_bronze_df(spark, *batch))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert collect_sorted_rows(withdrawal.withdraw_batch(store, 3)) == [
        ("2025-11", 1, 0),
        ("2025-12", 0, 1),
    ]
    assert served_events(store) == [*events_before, (30, 51)]
    assert collect_sorted_rows(withdrawal.withdraw_batch(store, 4)) == [
        ("2025-12", 1, 0)
    ]
    assert (
        served_events(store)
        == collect_sorted_rows(store.read_csv(GOLD), "globaleventid", "ingest_seq")
        == events_before
    )


@pytest.mark.parametrize("damage", ["lost", "unreadable"])
def test_corrupt_batch_blocks_other_withdrawals_until_withdrawn(store, damage):
    batch_dir = Path(store.root, "merged/batch=2")
    shutil.rmtree(batch_dir)
    if damage == "unreadable":
        # Simulate corruption: a committed directory whose only data file is not valid Parquet.
        batch_dir.mkdir()
        (batch_dir / "_SUCCESS").touch()
        (batch_dir / "part-junk.parquet").write_text("junk")
    paths_before = set(Path(store.root).rglob("*"))
    for batch_number, error_pattern in (
        (1, "batch=2 has 0|part-junk"),
        (7, "no batch 7"),
    ):
        with pytest.raises(Exception, match=error_pattern):
            withdrawal.withdraw_batch(store, batch_number)
    assert set(Path(store.root).rglob("*")) == paths_before

    assert collect_sorted_rows(withdrawal.withdraw_batch(store, 2)) == [
        ("2025-05", 1, 0),
        ("2025-08", 1, 0),
    ]
    assert repair.check_layers(store).filter("damaged").isEmpty()


def test_relabeling_overwrites_only_changed_gold_partitions(store, tmp_path):
    files_before = list_layer_files(store)
    assert run_and_verify_recovery(
        store,
        partial(rewording.reword_gold, codebook=RevisedCodebook()),
        tmp_path,
        RevisedCodebook(),
    ) == [
        ("2025-02", "pilier_label", "Assaut", 'Heurts, "graves"', 1),
        ("2025-03", "media_lang_group", "autre", "francophone", 1),
    ]
    overwritten_partitions = {
        (path.parts[0], path.parent.name.partition("=")[2])
        for path in files_before - list_layer_files(store)
    }
    assert overwritten_partitions == {("gold", "2025-02"), ("gold", "2025-03")}


def test_relabeling_supports_codebook_above_literal_limit_and_is_resumed_by_merge(
    spark, store, tmp_path
):
    names = [f"outlet{i}" for i in range(MAX_LITERAL_ENTRIES)]
    markers = [
        {"marker": name, "rule_set": "language", "media_group": "anglophone"}
        for name in (*names, "matin")
    ]
    codes = [
        {"root_code": name, "gold_label": "Talks", "serving_label": "Words"}
        for name in (*names, "04")
    ]
    tables = {"source_markers": markers, "root_codes": codes}
    codebook = StoredCodebook(
        spark, samples.write_data_dir(tmp_path / "dictionaries", tables)
    )
    snapshots = snapshot_after_each_write(
        store, partial(rewording.reword_gold, codebook=codebook), tmp_path
    )
    assert repair.check_layers(store, codebook).filter("damaged").isEmpty()

    interrupted_store = next(
        snapshot for snapshot in snapshots if not snapshot.has(GOLD)
    )
    late_events.merge_late_events(
        interrupted_store, samples.create_bronze_df(spark, *BATCHES[1]), codebook
    )
    assert read_store_contents(interrupted_store) == read_store_contents(
        store
    ) and interrupted_store.has(GOLD)


def test_lazy_read_returns_original_snapshot_or_fails(spark, store):
    spark.conf.set("spark.sql.files.ignoreMissingFiles", True)
    try:
        lazy_dfs = [read_gold(spark, store.parquet_path(GOLD)), store.read_csv(GOLD)]
        events_before = served_events(store)
        late_events.merge_late_events(
            store, samples.create_bronze_df(spark, make_raw_event(20, 40, 2))
        )
        assert [
            collect_sorted_rows(gold_df, "globaleventid", "ingest_seq")
            for gold_df in lazy_dfs
        ] == [events_before] * 2
        rewording.reword_gold(store, RevisedCodebook())
        for gold_df in lazy_dfs:
            with pytest.raises(Exception, match="FILE_NOT_EXIST"):
                gold_df.collect()
    finally:
        spark.conf.unset("spark.sql.files.ignoreMissingFiles")


def test_read_fails_when_update_starts_and_commits_during_file_listing(
    spark, store, monkeypatch
):
    def with_concurrent_update(read_fn):
        def wrapper(*args):
            store.changes(GOLD).add({"job": "update"})
            df = read_fn(*args)
            store.changes(GOLD).add({})
            return df

        return wrapper

    monkeypatch.setattr(
        files, "read_as_stored", with_concurrent_update(files.read_as_stored)
    )
    monkeypatch.setattr(LayerCopy, "read", with_concurrent_update(LayerCopy.read))
    for read_fn in (
        partial(read_gold, spark, store.parquet_path(GOLD)),
        partial(store.read_csv, GOLD),
    ):
        with pytest.raises(FileNotFoundError):
            read_fn()


def test_cli_applies_corrections_and_check_only_writes_nothing(
    spark, store, warehouse, awkward_dir, capsys
):
    def run_cli(command: str) -> int:
        return cli.main([*command.split(), "--store", store.root], spark)

    backfill_cmd = f"backfill --warehouse {warehouse.path} --since {JULY}"
    reword_cmd = f"--dictionaries {awkward_dir} reword"
    paths_before = set(Path(store.root).rglob("*"))
    assert [
        run_cli(f"{backfill_cmd} --check-only"),
        run_cli(f"{reword_cmd} --check-only"),
        run_cli("batches"),
    ] == [0, 0, 0]
    assert (
        "nb_rows" in capsys.readouterr().out
        and set(Path(store.root).rglob("*")) == paths_before
    )
    assert [
        run_cli("withdraw --number 9"),
        run_cli("withdraw --number 2"),
        run_cli(backfill_cmd),
        run_cli(reword_cmd),
    ] == [1, 0, 0, 0]
    assert served_events(store) == [
        (1, 11),
        (2, 12),
        (3, 13),
        (4, 14),
        (5, 21),
        (6, 15),
        (9, 19),
    ]
    assert (
        repair.check_layers(store, StoredCodebook(spark, awkward_dir))
        .filter("damaged")
        .isEmpty()
    )
