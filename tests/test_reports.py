"""Every table written by a report job matches its reference SQL."""

import csv

import pytest

from pressgauge.operators.enrichment import serving_view
from pressgauge.plans import pages
from pressgauge.plans.exploration import exploration_report
from pressgauge.queries import (
    actors_sql,
    geography_sql,
    media_sql,
    overview_sql,
    reports,
    reports_sql,
    signals_sql,
)
from pressgauge.queries.inputs import WATCH_LIST, store_gold
from pressgauge.sources.codebook import StoredCodebook
from pressgauge.sources.layers import read_gold
from pressgauge.sources.layers import read_gold
from tests.comparing import assert_same_rows, run_sql

WRITTEN_TABLES = {
    reports.signals_page: {
        "headline_kpis": overview_sql.HEADLINE_KPIS,
        "weekly_anomalies": signals_sql.WEEKLY_ANOMALIES,
        "monthly_stability": overview_sql.MONTHLY_STABILITY,
        "monthly_quad_counts": overview_sql.MONTHLY_QUAD_COUNTS,
        "monthly_sentiment_share": overview_sql.MONTHLY_SENTIMENT_SHARE,
        "pillar_counts": f"""SELECT item AS pilier, nb_events FROM ({overview_sql.VALUE_DISTRIBUTION})
            WHERE dimension = 'pilier'""",
    },
    reports.influence_page: {
        "top_actors": actors_sql.TOP_ACTORS,
        "foreign_countries": actors_sql.FOREIGN_COUNTRIES,
        "actor_type_crosstab": f"{actors_sql.ACTOR_TYPE_CROSSTAB} ORDER BY nb_events DESC, a1_label, a2_label LIMIT 15",
        "top_relations": actors_sql.TOP_RELATIONS,
    },
    reports.media_geo_page: {
        "source_tone_gap": media_sql.SOURCE_TONE_GAP,
        "tone_by_language": media_sql.TONE_BY_LANGUAGE,
        "source_bias": media_sql.SOURCE_BIAS,
        "map_points": geography_sql.MAP_POINTS,
        "zone_stats": geography_sql.ZONE_STATS,
        "zone_monthly_tone": geography_sql.ZONE_MONTHLY_TONE,
    },
    reports.alert_page: {
        "alert_feed": signals_sql.ALERT_FEED,
        "event_explorer": overview_sql.EVENT_EXPLORER,
    },
    reports.exploration_report: reports_sql.EXPLORATION_TABLES,
}

PAGES = [
    "signals_page",
    "influence_page",
    "media_geo_page",
    "alert_page",
    "export_events_csv",
]


@pytest.fixture(scope="module")
def stored_view(spark, awkward_dir, tmp_path_factory):
    gold_df = read_gold(
        spark, store_gold(spark, awkward_dir, str(tmp_path_factory.mktemp("layers")))
    )
    return serving_view(gold_df, StoredCodebook(spark, awkward_dir))


@pytest.mark.parametrize("job", WRITTEN_TABLES, ids=lambda job: job.__name__)
def test_output_tables_match_reference_sql_and_overwrite_existing_data(
    spark, awkward_dir, tmp_path, job
):
    existing_path = tmp_path / next(iter(WRITTEN_TABLES[job]))
    spark.range(3).write.parquet(str(existing_path))
    job(spark, awkward_dir, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} - {"gold"} == set(
        WRITTEN_TABLES[job]
    )
    for name, sql in WRITTEN_TABLES[job].items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), run_sql(sql, awkward_dir)
        )


def test_filter_is_applied_before_aggregation(spark, data_dir, tmp_path):
    counts = reports.alert_page(spark, data_dir, str(tmp_path), WATCH_LIST).first()
    feed_df = spark.read.parquet(str(tmp_path / "alert_feed")).drop("badge", "tension")
    assert_same_rows(feed_df, run_sql(signals_sql.FILTERED_ALERT_FEED, data_dir))
    assert (
        counts.explorer_rows == run_sql(overview_sql.FILTER_EVENTS, data_dir).num_rows
    )


@pytest.mark.parametrize("name", PAGES)
def test_page_from_stored_gold_matches_page_from_raw_events(
    spark, awkward_dir, stored_view, tmp_path, name
):
    gold_page_df = getattr(pages, name)(stored_view, str(tmp_path), WATCH_LIST)
    assert_same_rows(
        gold_page_df, getattr(reports, name)(spark, awkward_dir, chosen=WATCH_LIST)
    )


def test_each_exported_csv_has_display_name_header(spark, awkward_dir, tmp_path):
    exported_df = reports.export_events_csv(
        spark, awkward_dir, str(tmp_path), WATCH_LIST
    )
    record_count = 0
    for part_path in tmp_path.rglob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            assert (
                next(csv_file)
                == "Date,Acteur 1,Acteur 2,Type,Categorie,Pilier,Ton,Goldstein,Lieu,Source\n"
            )
            record_count += sum(len(record) == 10 for record in csv.reader(csv_file))
    assert (
        record_count
        == exported_df.count()
        == run_sql(overview_sql.FILTER_EVENTS, awkward_dir).num_rows
        > 0
    )


def test_exploration_fails_without_gold(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        exploration_report(
            read_gold(spark, str(tmp_path / "gold")), str(tmp_path / "output")
        )
    assert not any(tmp_path.iterdir())
