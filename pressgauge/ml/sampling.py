"""Exact stratified splits and folds, and class weights.

``randomSplit`` and ``sampleBy`` give only approximate sizes and depend on partitioning. Here only the
label and one sort key per row are ranked to find the cutoffs for each class. Rows are then compared
with those cutoffs, which avoids shuffling the full rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName, as_column, percent
from pressgauge.ml.features import LABEL, ROW_ID
from pressgauge.operators.joins import lookup_join
from pressgauge.operators.ranking import value_at, with_group_positions
from pressgauge.sources.scratch import materialize

SEED = 42
TEST_FRACTION = 0.2
DEFAULT_FOLDS = 5


def stratified_split(
    df: DataFrame,
    key: str = ROW_ID,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``) and the total and test row counts of each class.

    The test set takes ``test_share`` of each class, rounded to the nearest row, choosing the lowest seeded
    hashes of the unique ``key``. XXH64 is a bijection on 64-bit integers, so there are no ties.
    """
    row_hash = F.xxhash64(F.lit(seed), F.col(key).cast("bigint"))
    test_count = _rounded_row_count("group_rows", test_share)
    cutoffs = (
        with_group_positions(df.select(LABEL, row_hash.alias("draw")), [LABEL], "draw")
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("class_rows"),
            F.max(test_count).alias("class_test_rows"),
            value_at("draw", test_count - 1).alias("_last_test_draw"),
        )
    )
    split = F.when(row_hash <= F.col("_last_test_draw"), "test").otherwise("train")
    return _join_cutoffs(df, cutoffs).select(
        *df.columns, "class_rows", "class_test_rows", split.alias("split")
    )


def stratified_folds(
    df: DataFrame, key: str = ROW_ID, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Add a 1-based ``fold``, splitting each class into contiguous ``key`` ranges whose sizes differ by at most one."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold_starts = {
        f"_start_{fold}": F.expr(f"(group_rows * {fold} + {folds - 1}) div {folds}")
        for fold in range(1, folds)
    }
    ranked = with_group_positions(df.select(LABEL, key), [LABEL], key)
    cutoffs = ranked.groupBy(LABEL).agg(
        *(value_at(key, position).alias(name) for name, position in fold_starts.items())
    )
    fold = sum(
        (F.when(F.col(key) >= F.col(name), 1).otherwise(0) for name in fold_starts),
        F.lit(1),
    )
    return _join_cutoffs(df, cutoffs).select(*df.columns, fold.alias("fold"))


def class_weights(df: DataFrame, test_share: float = TEST_FRACTION) -> DataFrame:
    """Return the row count, percentage, training row count and balanced weight of each class."""
    class_counts = df.groupBy(LABEL).agg(F.count("*").alias("class_rows"))
    global_window = Window.partitionBy()
    train_count = F.col("class_rows") - _rounded_row_count("class_rows", test_share)
    return class_counts.withColumns(
        {
            "class_pct": F.bround(
                percent("class_rows", F.sum("class_rows").over(global_window)), 1
            ),
            "train_rows": train_count,
            "class_weight": F.try_divide(
                F.avg(train_count).over(global_window), train_count
            ),
        }
    )


def _rounded_row_count(row_count: ColumnOrName, fraction: float) -> Column:
    return F.floor(as_column(row_count) * fraction + 0.5)


def _join_cutoffs(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    return lookup_join(df, materialize(cutoffs, "cuts"), [LABEL])
