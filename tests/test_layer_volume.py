"""Layer jobs keep shuffle and write volume low without changing their results."""

from collections.abc import Callable
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pressgauge.operators import cleaning, enrichment, joins
from pressgauge.plans import late_events, layers, repair, rewording, withdrawal
from pressgauge.queries import layers as queries
from pressgauge.sources import files
from pressgauge.sources.codebook import DEFAULT_CODEBOOK, Codebook
from pressgauge.sources.deliveries import RawEventStore
from pressgauge.sources.layers import (
    BRONZE,
    CSV,
    CSV_COMPRESSION_KEY,
    GOLD,
    SILVER,
    LayerStore,
)
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.stores import list_layer_files

NB_ROWS = 2000
URL_BYTES = 2048
TOTAL_URL_BYTES = NB_ROWS * URL_BYTES


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Two months of raw events with 2% duplicates. The synthetic URLs are long and compress poorly."""
    hash_exprs = ", ".join(
        f"sha2(concat(id, '/{i}'), 512)" for i in range(URL_BYTES // 128)
    )
    overrides_df = spark.range(NB_ROWS, numPartitions=2).selectExpr(
        "if(id % 50 = 1, id - 1, id) AS globaleventid",
        "id AS ingest_seq",
        "20250115120000 + id % 2 * 100000000 AS dateadded",
        f"concat('https://news.example/', {hash_exprs}) AS sourceurl",
    )
    base_df = samples.create_bronze_df(spark, {})
    path = str(tmp_path_factory.mktemp("raw") / "events")
    overrides_df.crossJoin(F.broadcast(base_df.drop(*overrides_df.columns))).select(
        base_df.columns
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def raw_dir(raw, tmp_path_factory) -> str:
    return samples.write_data_dir(
        tmp_path_factory.mktemp("tables"), {"news_events": raw.toArrow().to_pylist()}
    )


@pytest.fixture
def store(spark, tmp_path) -> LayerStore:
    return LayerStore(spark, str(tmp_path))


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    return measure_metric_delta(spark, "shuffleBytesWritten", job)


def measure_metric_delta(spark, metric: str, job: Callable[[], object]) -> int:
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_source.metricRegistry().counter(metric)
    before = counter.getCount()
    job()
    return counter.getCount() - before


def test_silver_write_shuffles_full_rows_once(spark, store, raw):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: store.write_parquet(SILVER, layers.build_silver_rows(raw))
    )
    assert 0.5 * TOTAL_URL_BYTES < shuffle_bytes < 1.4 * TOTAL_URL_BYTES


@pytest.mark.parametrize("words", [1, joins.BITMAP_WORDS])
def test_full_row_cleaning_is_exact_at_any_bitmap_saturation(raw, monkeypatch, words):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    df = raw.withColumn(
        "globaleventid", F.expr("if(globaleventid < 5, NULL, globaleventid)")
    ).drop("sourceurl")
    df = df.union(df.filter("ingest_seq % 400 = 7"))
    assert_same_rows(cleaning.to_silver(df, whole_rows=True), cleaning.to_silver(df))


def test_relabeling_gold_does_not_shuffle_full_rows(spark, store, raw):
    class CustomCodebook(Codebook):
        gold_labels = dict.fromkeys(DEFAULT_CODEBOOK.gold_labels, "Own")

    store.write_parquet(GOLD, enrichment.to_gold(cleaning.to_silver(raw)))
    assert (
        measure_shuffle_bytes(
            spark, lambda: rewording.reword_gold(store, CustomCodebook())
        )
        < 0.1 * TOTAL_URL_BYTES
    )
    assert collect_sorted_rows(store.read(GOLD).groupBy("pilier_label").count()) == [
        ("Own", 1960)
    ]


def test_large_csv_copies_stay_gzipped_after_merge_and_repair(
    spark, store, monkeypatch
):
    monkeypatch.setattr("pressgauge.sources.layers.MOST_PLAIN_CSV_ROWS", 1)
    bronze_df = samples.create_bronze_df(
        spark, {"actiongeo_fullname": 'Two\n"lines"'}, {}
    )
    RawEventStore(store).replace_bronze(bronze_df)
    store.write(SILVER, layers.build_silver_rows(bronze_df))
    late_events.merge_late_events(
        store,
        samples.create_bronze_df(
            spark, {"globaleventid": 9, "dateadded": 20250915120000}
        ),
    )
    # Simulate corruption by truncating a gzip file.
    (corrupt_file,) = Path(store.csv_path(SILVER), "month=2025-09").glob(
        "part-*.csv.gz"
    )
    corrupt_file.with_name(f".{corrupt_file.name}.crc").unlink()
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:40])

    repaired_df = repair.repair_layers(store).filter("repaired AND layer = 'silver'")
    assert collect_sorted_rows(
        repaired_df, "file_format", "period", "rows_missing", "rows_after"
    ) == [("csv", "2025-09", 1, 1)]
    assert {path.suffix for path in list_layer_files(store) if CSV in path.parts} == {
        ".gz"
    }
    for layer in (SILVER, GOLD):
        assert_same_rows(store.read_csv(layer), store.read(layer))


def test_config_disables_compression_for_large_csv_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pressgauge.sources.layers.MOST_PLAIN_CSV_ROWS", 0)
    store = LayerStore(spark.newSession(), str(tmp_path))
    store.spark.conf.set(CSV_COMPRESSION_KEY, "none")
    store.copy(SILVER, CSV).write(
        layers.build_silver_rows(samples.create_bronze_df(store.spark, {}))
    )
    assert {path.suffix for path in list_layer_files(store)} == {".csv"}


def test_restart_shuffles_full_rows_once_for_both_layers(spark, store, raw):
    store.write_parquet(BRONZE, raw)
    assert (
        measure_shuffle_bytes(spark, lambda: layers.run_layers(store, mode="restart"))
        < 1.4 * TOTAL_URL_BYTES
    )
    assert (
        len(list_layer_files(store, "2025-*")) == 8
        and store.read_csv(GOLD).count() == 1960
    )


@pytest.mark.parametrize(
    "query", [queries.compact_layers, queries.enrich_gold, queries.extend_gold]
)
def test_queries_that_write_gold_shuffle_full_rows_once(spark, raw_dir, query):
    assert (
        measure_shuffle_bytes(spark, lambda: query(spark, raw_dir))
        < 1.4 * TOTAL_URL_BYTES
    )


def test_quarantine_above_broadcast_threshold_does_not_shuffle_valid_rows(
    spark, store, raw, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert (
        measure_shuffle_bytes(spark, lambda: layers.build_quarantine(store, raw))
        < 0.2 * TOTAL_URL_BYTES
    )
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{store.root}/quarantine"), "ingest_seq", "kept_seq"
    )
    assert quarantined_rows == [(seq + 1, seq) for seq in range(0, NB_ROWS, 50)]


def test_layer_writes_do_not_spill_with_low_spill_threshold(spark, raw, tmp_path):
    store = LayerStore(spark.newSession(), str(tmp_path))
    store.spark.conf.set("spark.sql.shuffle.partitions", 2)
    silver_df = layers.build_silver_rows(store.spark.read.parquet(*raw.inputFiles()))

    def write_layers():
        store.write(SILVER, silver_df)
        store.write_parquet(GOLD, enrichment.to_gold(store.read(SILVER)), by_month=True)
        store.copy(GOLD).replace(
            enrichment.to_gold(store.read(SILVER)), ["2025-01", "2025-02"]
        )

    executor_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    executor_conf.set(
        "spark.shuffle.spill.numElementsForceSpillThreshold", str(NB_ROWS // 4)
    )
    try:
        assert measure_metric_delta(spark, "diskBytesSpilled", write_layers) == 0
    finally:
        executor_conf.remove("spark.shuffle.spill.numElementsForceSpillThreshold")
    assert_same_rows(store.read(GOLD), enrichment.to_gold(cleaning.to_silver(raw)))
    assert store.spark.conf.get(files.MAX_CONCURRENT_WRITERS_KEY, None) is None


def test_task_writes_all_month_partitions_beyond_open_file_limit(
    spark, store, monkeypatch
):
    monkeypatch.setattr(files, "MOST_OPEN_FILES", 2)
    bronze_df = samples.create_bronze_df(
        spark, *({"dateadded": 20250115120000 + i % 5 * 10**8} for i in range(20))
    )
    silver_df = layers.build_silver_rows(bronze_df).coalesce(1)
    store.write_parquet(SILVER, silver_df, by_month=True)
    assert_same_rows(store.read_stored(SILVER), silver_df)


def test_overlapping_writes_keep_config_until_last_exit_and_respect_session_override(
    spark,
):
    session = spark.newSession()
    with ExitStack() as first_write:
        first_write.enter_context(files.unsorted_writes(session))
        with files.unsorted_writes(session):
            first_write.close()
            assert session.conf.get(files.MAX_CONCURRENT_WRITERS_KEY) == str(
                files.MOST_OPEN_FILES
            )
    assert session.conf.get(files.MAX_CONCURRENT_WRITERS_KEY, None) is None

    session.conf.set(files.MAX_CONCURRENT_WRITERS_KEY, 3)
    with files.unsorted_writes(session):
        assert session.conf.get(files.MAX_CONCURRENT_WRITERS_KEY) == "3"
    assert session.conf.get(files.MAX_CONCURRENT_WRITERS_KEY) == "3"


@pytest.mark.parametrize("words", [1, joins.BITMAP_WORDS])
def test_withdraw_batch_does_not_shuffle_unaffected_rows(
    spark, store, raw, monkeypatch, many_partitions, words
):
    is_late = F.col("globaleventid").isin(2, 3)
    store.write_parquet(SILVER, layers.build_silver_rows(raw.filter(~is_late)))
    late_events.merge_late_events(store, raw.filter(is_late))
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    assert (
        measure_shuffle_bytes(spark, lambda: withdrawal.withdraw_batch(store, 1))
        < 0.2 * TOTAL_URL_BYTES
    )
    assert_same_rows(store.read(SILVER), cleaning.to_silver(raw.filter(~is_late)))
