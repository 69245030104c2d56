"""Test the CLI end to end, from warehouse extraction to page publishing."""

from pathlib import Path

import pytest

from pressgauge import cli
from pressgauge.plans.monthly import read_monthly_summary
from pressgauge.queries import layers_sql, streams_sql
from pressgauge.sources.layers import GOLD, SILVER, LayerStore
from pressgauge.streaming.jobs import FeedQuality
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def run(spark):
    return lambda command: cli.main(command.split(), spark)


def test_estimate_and_over_budget_scan_write_nothing(
    run, awkward_dir, tmp_path, capsys
):
    layers_command = f"layers --store {tmp_path} --warehouse {awkward_dir}/world_events.parquet --budget-gb 0"
    assert run(f"{layers_command} --estimate") == 0
    assert "over_budget" in capsys.readouterr().out
    assert run(layers_command) == 1
    assert run(f"restart --store {tmp_path}") == 1
    assert not any(tmp_path.iterdir())


def test_export_is_transformed_merged_and_published(run, spark, awkward_dir, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    dictionary_args = f"--dictionaries {awkward_dir}"
    assert (
        run(
            f"{dictionary_args} restart --store {tmp_path} --export {awkward_dir}/news_events.parquet"
        )
        == 0
    )
    assert (
        run(
            f"{dictionary_args} merge --store {tmp_path} --batch {awkward_dir}/late_events.parquet"
        )
        == 0
    )
    expected = run_sql(layers_sql.MERGED_SILVER, awkward_dir).select(
        ["globaleventid", "dateadded", "numarticles"]
    )
    assert_same_rows(store.read_csv(GOLD).select(expected.column_names), expected)
    assert_same_rows(
        read_monthly_summary(store),
        run_sql(layers_sql.REFRESHED_MONTHLY_SUMMARY, awkward_dir),
    )
    assert run(f"quarantine --store {tmp_path}") == 0
    assert (
        run(
            f"catch-up --store {tmp_path} --warehouse {awkward_dir}/world_events.parquet"
        )
        == 1
    )

    gold_args = f"--gold {tmp_path}/absent --gold {store.parquet_path(GOLD)}"
    assert (
        run(
            f"publish signals {gold_args} --output {tmp_path}/page --pillar social --first-day 2025-06-01"
        )
        == 0
    )
    assert [
        row.pilier
        for row in spark.read.parquet(f"{tmp_path}/page/pillar_counts").collect()
    ] == ["social"]
    assert run(f"matrices {gold_args} --output {tmp_path}/wide") == 0
    assert run(f"backtest {gold_args} --output {tmp_path}/warnings") == 0
    assert run(f"cube {gold_args} --output {tmp_path}/cube") == 0
    assert (
        run(
            f"figures --cube {tmp_path}/cube --output {tmp_path}/drawn --pillar social --first-day 2025-06-01"
        )
        == 0
    )
    assert_same_rows(
        *(
            spark.read.parquet(f"{tmp_path}/{output_dir}/weekly_anomalies")
            for output_dir in ("drawn", "page")
        )
    )


def test_repair_builds_layers_after_import_and_check_only_writes_nothing(
    run, spark, awkward_dir, tmp_path
):
    assert run(f"repair --store {tmp_path}") == 1
    assert (
        run(f"import --store {tmp_path} --export {awkward_dir}/news_events.parquet")
        == 0
    )
    assert run(f"repair --store {tmp_path} --check-only") == 0
    assert [path.name for path in tmp_path.iterdir()] == ["bronze"]
    assert run(f"repair --store {tmp_path}") == 0
    assert_same_rows(
        LayerStore(spark, str(tmp_path)).read(SILVER),
        run_sql(layers_sql.CLEAN_SILVER, awkward_dir),
    )


def test_stream_processes_available_data_and_stops(run, spark, awkward_dir, tmp_path):
    assert (
        run(
            f"stream quality --feed {Path(awkward_dir, 'world_events.parquet')} --output {tmp_path}"
        )
        == 0
    )
    assert_same_rows(
        FeedQuality(spark, str(tmp_path)).read(),
        run_sql(streams_sql.FEED_QUALITY, awkward_dir),
    )
