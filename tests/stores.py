"""Helpers to inspect a layer store without Spark and simulate jobs interrupted between writes."""

import csv
import shutil
import threading
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from pressgauge.sources import files
from pressgauge.sources.layers import LayerStore


def list_layer_files(store: LayerStore, partition_pattern: str = "*") -> set[Path]:
    """List every layer's Parquet and CSV files with a matching partition value, relative to the store root."""
    matches = (
        Path(store.root).glob(f"*/{file_format}/*={partition_pattern}/part-*")
        for file_format in ("parquet", "csv")
    )
    return {path.relative_to(store.root) for paths in matches for path in paths}


def read_store_contents(store: LayerStore) -> dict[str, list[str]]:
    """Return sorted rows by partition directory for all layers and the monthly summary, ignoring ``row_action``."""
    summary_files = {
        path.relative_to(store.root)
        for path in Path(store.root).glob("silver/*/_derived/*/*/part-*")
    }
    rows_by_partition = {}
    for path in list_layer_files(store) | summary_files:
        if path.suffix == ".csv":
            with Path(store.root, path).open(newline="", encoding="utf-8") as csv_file:
                rows = list(csv.DictReader(csv_file))
        else:
            rows = pq.ParquetFile(Path(store.root, path)).read().to_pylist()
        for row in rows:
            rows_by_partition.setdefault(str(path.parent), []).append(
                repr(row | {"row_action": None})
            )
    return {partition: sorted(rows) for partition, rows in rows_by_partition.items()}


def copy_store(store: LayerStore, target_dir: Path) -> LayerStore:
    """Copy the store's files to ``target_dir`` and return a new store rooted there."""
    return LayerStore(store.spark, str(shutil.copytree(store.root, target_dir)))


def snapshot_after_each_write(
    store: LayerStore, job: Callable[[LayerStore], object], snapshot_dir: Path
) -> list[LayerStore]:
    """Run a job and snapshot the store after each write that changes its file listing, to simulate interruptions."""
    snapshots = []
    listings = [set(Path(store.root).rglob("*"))]
    write_lock = threading.Lock()

    def with_snapshot(write: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            with write_lock:
                result = write(*args, **kwargs)
                listings.append(set(Path(store.root).rglob("*")))
                if listings[-1] != listings[-2]:
                    snapshots.append(
                        copy_store(store, snapshot_dir / f"stop{len(snapshots)}")
                    )
                return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for target, name in (
            (DataFrameWriter, "save"),
            (DataFrameWriter, "parquet"),
            (files, "write_once"),
        ):
            patch.setattr(target, name, with_snapshot(getattr(target, name)))
        job(store)
    return snapshots
