"""Feature encoding: ordinal codes for categorical features, and standard scaling for clustering."""

from dataclasses import dataclass, field, replace
from functools import reduce
from math import isfinite
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.names import unique_column_name
from pressgauge.ml.features import CATEGORICAL_FEATURES, FEATURES
from pressgauge.operators.joins import lookup_join, size_in_bytes
from pressgauge.operators.ranking import with_group_positions
from pressgauge.sources import schemas
from pressgauge.sources.scratch import materialize

UNSEEN = -1

CODE_COLUMNS = {
    "event_category": "category_code",
    "department": "department_code",
    "actor1name": "actor_code",
}
ENCODED_COLUMNS = tuple(CODE_COLUMNS.get(name, name) for name in FEATURES)
STANDARDIZED_COLUMNS = tuple(f"z_{name}" for name in FEATURES)

VOCABULARY_SCHEMA = schemas.schema_of(
    feature=schemas.TEXT, value=schemas.TEXT, code=schemas.LONG
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from each categorical value to its index among its feature's values, in code point order.

    ``StringIndexer`` would hold every actor name in one process, and sorts by UTF-16 code unit. Here the codes
    are a lookup ``table`` that is indexed in parallel and joined to the rows; ``sizes`` has its bytes per feature.
    After :func:`join_vocabularies`, ``joined`` maps each feature to the column that already holds its code.
    """

    table: DataFrame
    sizes: dict[str, int]
    joined: dict[str, str] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Assign a code to each distinct categorical value in ``df``."""
        distinct_df = (
            df.unpivot([], list(CATEGORICAL_FEATURES), "feature", "value")
            .dropna()
            .distinct()
        )
        numbered_df = with_group_positions(distinct_df, ["feature"], "value")
        table = materialize(
            numbered_df.select("feature", "value", F.col("rows_before").alias("code")),
            "vocabulary",
        )
        return cls(
            table,
            dict(
                table.groupBy("feature")
                .agg(size_in_bytes(table.drop("feature")))
                .collect()
            ),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the three code columns, encoding unseen values as -1."""
        encoded_df = df
        for feature, code_col in CODE_COLUMNS.items():
            if feature in self.joined:
                encoded_df = encoded_df.withColumn(
                    code_col, F.col(self.joined[feature])
                )
            else:
                lookup_df = (
                    self.table.filter(F.col("feature") == feature)
                    .select("value", "code")
                    .toDF(feature, code_col)
                )
                encoded_df = lookup_join(
                    encoded_df,
                    lookup_df,
                    [feature],
                    self.sizes.get(feature, 0),
                    keys_from=df,
                )
        return encoded_df.select(*df.columns, *CODE_COLUMNS.values()).fillna(
            UNSEEN, list(CODE_COLUMNS.values())
        )


def join_vocabularies(
    df: DataFrame, *vocabularies: Vocabulary
) -> tuple[DataFrame, list[Vocabulary]]:
    """Return ``df`` joined to every vocabulary's codes, and vocabulary copies that encode it without another join.

    A feature with too many values to broadcast then costs one shuffle, regardless of how many models score the rows.
    """
    indices = range(len(vocabularies))
    entries = reduce(
        DataFrame.union,
        (
            vocabularies[index].table.withColumn("place", F.lit(index))
            for index in indices
        ),
    )
    code_exprs = (
        F.max(F.when(F.col("place") == index, F.col("code"))).alias(f"code{index}")
        for index in indices
    )
    table = entries.groupBy("feature", "value").agg(*code_exprs)
    sizes = dict(
        table.groupBy("feature").agg(size_in_bytes(table.drop("feature"))).collect()
    )

    encoded_df = df
    column_maps = [
        {name: unique_column_name(df, f"{name}{index}") for name in CODE_COLUMNS}
        for index in indices
    ]
    for feature in CODE_COLUMNS:
        lookup_df = table.filter(F.col("feature") == feature).drop("feature")
        lookup_df = lookup_df.toDF(
            feature, *(column_map[feature] for column_map in column_maps)
        )
        encoded_df = lookup_join(
            encoded_df, lookup_df, [feature], sizes.get(feature, 0), keys_from=df
        )
    return encoded_df, [
        replace(vocabulary, joined=column_map)
        for vocabulary, column_map in zip(vocabularies, column_maps)
    ]


@dataclass(frozen=True)
class FeatureSpace:
    """Encoding followed by scaling to zero mean and unit population standard deviation, for distances between events."""

    vocabulary: Vocabulary
    means: list[float]
    deviations: list[float]
    nb_rows: int

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit codes, means and standard deviations on all of ``df``. Raise ``ValueError`` on infinite feature values."""
        vocabulary = Vocabulary.fit(df)
        means = F.array(*(F.zeroifnull(F.avg(name)) for name in ENCODED_COLUMNS))
        stddevs = F.array(
            *(
                F.expr(f"if(min({name}) < max({name}), stddev_pop({name}), 0)")
                for name in ENCODED_COLUMNS
            )
        )
        space = cls(
            vocabulary, *vocabulary.encode(df).agg(means, stddevs, F.count("*")).first()
        )
        for feature, mean, stddev in zip(FEATURES, space.means, space.deviations):
            if not isfinite(mean + stddev):
                raise ValueError(
                    f"{feature} cannot be scaled: it has a value that is infinite or too large"
                )
        return space

    def standardize(self, df: DataFrame) -> DataFrame:
        """Add one ``z_`` column per feature. Features that were constant in the training data are set to 0."""
        scaled_columns = {
            target: (F.col(source) - mean) / stddev if stddev else F.lit(0.0)
            for target, source, mean, stddev in zip(
                STANDARDIZED_COLUMNS, ENCODED_COLUMNS, self.means, self.deviations
            )
        }
        return (
            self.vocabulary.encode(df)
            .withColumns(scaled_columns)
            .drop(*CODE_COLUMNS.values())
        )
