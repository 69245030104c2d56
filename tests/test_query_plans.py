"""Check physical plans for the pruning, pushdown and shuffle behavior needed at scale."""

import re
from datetime import date

import pytest

from pressgauge.operators import enrichment
from pressgauge.operators.overview import gold_summary
from pressgauge.operators.selection import Selection, filter_events
from pressgauge.operators.signals import weekly_profile
from pressgauge.queries import (
    actors,
    geography,
    layers,
    learning,
    media,
    overview,
    signals,
)
from pressgauge.queries.inputs import store_gold
from pressgauge.sources.layers import read_gold
from pressgauge.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scan_detail(plan: str, field: str) -> str:
    return re.search(rf"{field}: (\[.*?\](?=, [A-Z])|struct<.*?>)", plan)[1]


@pytest.mark.parametrize(
    "query",
    [
        layers.classify_sources,
        overview.product_score,
        overview.quad_month_matrix,
        signals.country_alert_feed,
        actors.actor_profiles,
        actors.actor_type_tone_matrix,
        media.approx_weekly_reach,
        geography.tension_grid,
        learning.read_training_csv,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, awkward_dir, plan_of, query):
    assert not re.search(
        "Python|MapInArrow|Cartesian|NestedLoop", plan_of(query(spark, awkward_dir))
    )


def test_deduplicates_before_shuffle_and_prunes_columns(spark, awkward_dir, plan_of):
    plan = plan_of(signals.weekly_anomalies(spark, awkward_dir))
    assert re.search(
        r"Exchange hashpartitioning\(globaleventid.*\n.*WindowGroupLimit .* Partial",
        plan,
    )
    assert "IsNotNull(actor1name)" in get_scan_detail(plan, "PushedFilters")
    assert get_scan_detail(plan, "ReadSchema").count(":") == 9


@pytest.mark.parametrize(
    "query", [signals.alert_feed, actors.actor_profiles, overview.current_product_score]
)
def test_context_and_scaling_use_single_scan(spark, awkward_dir, plan_of, query):
    assert plan_of(query(spark, awkward_dir)).count("FileScan") == 1


def test_source_url_is_dropped_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(media.source_bias(spark, awkward_dir))
    assert (
        "sourceurl" not in plan.partition("Exchange hashpartitioning(globaleventid")[0]
    )


@pytest.mark.parametrize(
    "query", [overview.top_events, geography.map_points, actors.top_actors]
)
def test_top_n_queries_avoid_global_sort(spark, awkward_dir, plan_of, query):
    plan = plan_of(query(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_filter_on_stored_gold_prunes_month_partitions_and_shuffles_once(
    spark, awkward_dir, plan_of, tmp_path
):
    view_df = enrichment.serving_view(
        read_gold(spark, store_gold(spark, awkward_dir, str(tmp_path)))
    )
    plan = plan_of(
        weekly_profile(
            filter_events(
                view_df, Selection(date(2025, 3, 1), date(2025, 4, 15), ["social"])
            )
        )
    )
    assert "2025-03" in get_scan_detail(
        plan, "PartitionFilters"
    ) and "2025-04" in get_scan_detail(plan, "PartitionFilters")
    for predicate in (
        "EqualTo(eventyear,2025)",
        "EqualTo(pilier,social)",
        "LessThan(event_date,2025-04-16",
    ):
        assert predicate in get_scan_detail(plan, "PushedFilters")
    assert plan.count("Exchange") == 1


def test_gold_summary_scans_once_and_limits_actors_before_shuffle(
    spark, awkward_dir, plan_of, tmp_path
):
    plan = plan_of(
        gold_summary(read_gold(spark, store_gold(spark, awkward_dir, str(tmp_path))))
    )
    assert plan.count("FileScan") == 1
    assert re.search(
        r"Exchange hashpartitioning\(section#\d+, \d+\).*\n.*WindowGroupLimit .* Partial",
        plan,
    )


def test_extract_prunes_load_date_partitions_and_does_not_shuffle(
    spark, awkward_dir, plan_of, tmp_path
):
    warehouse = Warehouse.store(
        spark.read.parquet(f"{awkward_dir}/world_events.parquet"), str(tmp_path)
    )
    plan = plan_of(warehouse.extract())
    assert "2025-12-31" in get_scan_detail(plan, "PartitionFilters")
    assert "EqualTo(actiongeo_countrycode,BN)" in get_scan_detail(plan, "PushedFilters")
    assert "Exchange" not in plan


def test_map_points_avoid_coalesce_and_alert_counts_skip_context(
    spark, awkward_dir, plan_of
):
    assert "Coalesce" not in plan_of(geography.map_points(spark, awkward_dir))
    assert "Expand" not in plan_of(signals.alert_counts(spark, awkward_dir))
