"""Test cleaning, enrichment, views and filtering on synthetic events."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pressgauge.operators import cleaning, enrichment
from pressgauge.operators.selection import Selection, event_explorer, filter_events
from pressgauge.sources import schemas
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_deduplication_keeps_next_valid_record_when_first_is_invalid(spark):
    bronze_df = samples.create_bronze_df(
        spark,
        {"globaleventid": 7, "actor1name": None},
        {"globaleventid": 7, "ingest_seq": 9, "numarticles": 90},
        {"globaleventid": 7, "ingest_seq": 5, "numarticles": 50},
        {"globaleventid": 7, "ingest_seq": 5, "numarticles": 50},
    )
    assert collect_sorted_rows(
        cleaning.to_silver(bronze_df), "ingest_seq", "numarticles"
    ) == [(5, 50)]


def test_audit_out_of_range_count_excludes_unparseable_codes(spark):
    bronze_df = samples.create_bronze_df(
        spark,
        *({"eventcode": code} for code in ["010", "2000", "2041", "-1", "---", None]),
    )
    audit = cleaning.quality_audit(bronze_df.union(bronze_df)).first()
    assert (audit.rows_in, audit.codes_out_of_range, audit.rows_rejected) == (12, 4, 8)
    assert (audit.duplicates_removed, audit.rows_out) == (2, 2)
    assert cleaning.quality_audit(bronze_df, max_code=2100).first().rows_out == 3


def test_casts_string_columns_regardless_of_name_case(spark):
    bronze_df = samples.create_bronze_df(spark, {})
    string_df = bronze_df.select(
        *(F.col(name).cast("string").alias(name.upper()) for name in bronze_df.columns)
    )
    string_df = string_df.withColumns(
        {"AVGTONE": F.lit("abc"), "NUMARTICLES": F.lit("3.7"), "NUMSOURCES": F.lit("")}
    )
    cleaned_rows = collect_sorted_rows(
        cleaning.to_silver(string_df),
        "dateadded",
        "avgtone",
        "numarticles",
        "numsources",
        "actiongeo_lat",
    )
    assert cleaned_rows == [(datetime(2025, 3, 5, 10, 15), None, 3, 0, 7.0)]


def test_missing_column_error_lists_column_names(spark):
    with pytest.raises(schemas.MissingColumnError, match="eventcode, avgtone"):
        cleaning.to_silver(
            samples.create_bronze_df(spark, {}).drop("eventcode", "avgtone")
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(-50, 50), st.tuples(st.integers(0, 4), st.booleans()), max_size=25
    )
)
def test_deduplication_keeps_lowest_valid_ingest_seq_regardless_of_partitioning(
    spark, feed
):
    overrides = [
        {
            "ingest_seq": ingest_seq,
            "globaleventid": event_id,
            "eventcode": "010" if is_valid else "X",
        }
        for ingest_seq, (event_id, is_valid) in feed.items()
    ]
    min_seq_by_event = {}
    for ingest_seq, (event_id, is_valid) in sorted(feed.items()):
        if is_valid:
            min_seq_by_event.setdefault(event_id, ingest_seq)
    silver_df = cleaning.to_silver(
        samples.create_bronze_df(spark, *overrides, *overrides).repartition(3)
    )
    assert collect_sorted_rows(silver_df, "globaleventid", "ingest_seq") == sorted(
        min_seq_by_event.items()
    )


def test_cleaning_is_idempotent(spark, awkward_dir):
    silver_df = cleaning.to_silver(
        spark.read.parquet(f"{awkward_dir}/news_events.parquet")
    )
    assert_same_rows(cleaning.to_silver(silver_df), silver_df)


def test_gold_has_declared_schema_and_default_labels(spark):
    gold_df = enrichment.to_gold(
        cleaning.to_silver(samples.create_bronze_df(spark, {"eventrootcode": "15"}))
    )
    assert gold_df.schema.simpleString() == schemas.GOLD.simpleString()
    view_df = enrichment.serving_view(gold_df)
    assert collect_sorted_rows(view_df, "pilier_label", "event_root_label") == [
        ("Coercition", "Force militaire")
    ]


def test_serving_view_keeps_stored_labels_and_falls_back_for_missing_columns(spark):
    gold_df = enrichment.to_gold(
        samples.events(
            spark, [{"sqldate": 20250101, "avgtone": -2.0}, {"eventyear": 2024}]
        )
    )
    legacy_df = gold_df.drop("event_date", "sentiment_proxy").withColumn(
        "quad_class_label", F.lit("as stored")
    )
    view_df = filter_events(
        enrichment.serving_view(legacy_df), Selection(last_day=date(2025, 1, 31))
    )
    assert collect_sorted_rows(
        view_df, "mois", "sentiment_proxy", "quad_class_label"
    ) == [("2025-01", "négatif", "as stored")]
    assert enrichment.serving_view(gold_df.drop("eventyear")).count() == 2


def test_undated_event_is_not_replaced_by_later_dated_duplicate(spark):
    gold_df = enrichment.to_gold(
        samples.events(spark, [{"sqldate": 0}, {"globaleventid": 1}])
    )
    assert enrichment.event_day_view(gold_df).isEmpty()


def test_filter_includes_entire_last_day_and_ignores_empty_lists(spark):
    timestamps = [20250131235959, 20250201000000, 20250228235959, 20250301000000]
    events_df = samples.events(
        spark, [{"dateadded": timestamp} for timestamp in timestamps], "period"
    )
    february_filter = Selection(
        date(2025, 2, 1), date(2025, 2, 28), pillars=[], sentiments=None
    )
    assert collect_sorted_rows(
        filter_events(events_df, february_filter), "globaleventid"
    ) == [(2,), (3,)]
    assert filter_events(events_df, Selection()).count() == 4


def test_explorer_selects_only_available_columns(spark):
    explorer_df = event_explorer(samples.events(spark, [{"avgtone": 1.23456}]))
    assert explorer_df.columns == [
        "event_date",
        "acteur_1",
        "acteur_2",
        "ton",
        "goldstein",
        "lieu",
    ]
    assert explorer_df.first().ton == 1.23
