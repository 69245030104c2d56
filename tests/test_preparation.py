"""Check feature extraction, encoding, scaling, splits and folds against brute-force results."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from pressgauge.ml import features, sampling
from pressgauge.ml.encoding import FeatureSpace, Vocabulary
from pressgauge.operators import joins
from pressgauge.queries import learning, learning_sql
from pressgauge.sources.schemas import MissingColumnError
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

CLASS_SIZES = {"one": 1, "two": 2, "three": 3, "seven": 7, "eight": 8, "many": 2003}


@pytest.fixture
def classes(spark):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)]
    rows = [(n * n - 50, label) for n, label in enumerate(labels)]
    return samples.table(spark, "row_id bigint, sentiment string", *rows)


def test_calendar_features_and_null_date_defaults(spark):
    dates_df = samples.table(spark, "date date", (date(2025, 1, 6),), (None,))
    assert collect_sorted_rows(
        features.calendar_features(dates_df), *features.CALENDAR_FEATURES
    ) == [(-1, 0, 0, 0), (0, 6, 1, 1)]


def test_training_set_derives_columns_from_raw_events_and_requires_date_column(spark):
    raw_df = samples.create_bronze_df(
        spark, {"actiongeo_fullname": None, "avgtone": -1.5}
    ).withColumn("event_category", F.lit("x"))
    training_df = features.training_set(raw_df, key="globaleventid")
    assert collect_sorted_rows(
        training_df, "day_of_month", "department", "sentiment"
    ) == [(5, "inconnu", "Négatif")]
    with pytest.raises(MissingColumnError, match="date"):
        features.training_set(raw_df.drop("dateadded"), key="globaleventid")


def test_ordinal_encoding_uses_code_point_order_and_maps_unseen_values_to_minus_one(
    spark,
):
    def create_df(*names):
        return samples.create_training_df(
            spark, *({"actor1name": name} for name in names)
        )

    encoded_df = Vocabulary.fit(create_df("b", "𠮷", "Ｚ", "B", "b")).encode(
        create_df("B", "b", "Ｚ", "𠮷", "z")
    )
    assert [
        code for _, code in collect_sorted_rows(encoded_df, "row_id", "actor_code")
    ] == [0, 1, 2, 3, -1]


def test_vocabulary_above_broadcast_threshold_gives_same_encoding(
    spark, data_dir, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(
        learning.ordinal_encode(spark, data_dir),
        run_sql(learning_sql.ORDINAL_CODES, data_dir),
    )


def test_scaling_uses_population_stddev_and_zeroes_constant_features(spark):
    df = samples.create_training_df(
        spark,
        *({"numarticles": articles, "goldsteinscale": 0.1} for articles in range(3))
    )
    scaled_rows = collect_sorted_rows(
        FeatureSpace.fit(df).standardize(df), "z_numarticles", "z_goldsteinscale"
    )
    assert scaled_rows == [(pytest.approx(z), 0) for z in (-(1.5**0.5), 0, 1.5**0.5)]


def test_stratified_split_is_exact_per_class_and_uniform_across_id_ranges(
    classes, many_partitions
):
    rows = sorted(sampling.stratified_split(classes).collect())
    test_counts = Counter(row.sentiment for row in rows if row.split == "test")
    assert len(rows) == sum(CLASS_SIZES.values())
    for row in rows:
        assert row.class_rows == CLASS_SIZES[row.sentiment]
        assert (
            row.class_test_rows
            == test_counts[row.sentiment]
            == round(row.class_rows / 5)
        )
    for start in range(0, 2000, 500):
        assert 70 < sum(row.split == "test" for row in rows[start : start + 500]) < 130


def test_stratified_split_depends_on_seed_not_row_order_or_partitioning(classes):
    split_rows = collect_sorted_rows(sampling.stratified_split(classes))
    assert (
        collect_sorted_rows(
            sampling.stratified_split(classes.orderBy(F.desc("row_id")).repartition(5))
        )
        == split_rows
    )
    assert collect_sorted_rows(sampling.stratified_split(classes, seed=7)) != split_rows


def test_stratified_folds_are_contiguous_and_balanced(classes, many_partitions):
    folds = defaultdict(list)
    for _, label, fold in collect_sorted_rows(sampling.stratified_folds(classes)):
        folds[label].append(fold)
    assert folds == {
        label: [5 * n // size + 1 for n in range(size)]
        for label, size in CLASS_SIZES.items()
    }


def test_split_and_class_weights_queries_agree_on_train_counts(spark, awkward_dir):
    train_counts_df = (
        learning.stratified_split(spark, awkward_dir)
        .filter("split = 'train'")
        .groupBy("sentiment")
        .count()
    )
    assert collect_sorted_rows(train_counts_df) == collect_sorted_rows(
        learning.class_weights(spark, awkward_dir), "sentiment", "train_rows"
    )
