"""Compare national and international media coverage of the country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.outlets import INTERNATIONAL, NATIONAL
from pressgauge.functions.tallies import EVENT_AGGREGATOR, EventAggregator
from pressgauge.operators.grouping import group_by_period
from pressgauge.operators.ranking import quantile, with_group_positions

QUARTILES = {"q1": 0.25, "median_tone": 0.5, "q3": 0.75}

# Whiskers extend up to this many interquartile ranges beyond the box.
WHISKER_IQR_FACTOR = 1.5


def tone_by_source(events: DataFrame) -> DataFrame:
    """Compute event count and mean tone for national and international media."""
    return _volume_and_tone(events, "source_type")


def source_bias(events: DataFrame) -> DataFrame:
    """Compute event count and mean tone per source type and pillar, to compare the themes each type covers."""
    return _volume_and_tone(events, "source_type", "pilier")


def tone_by_language(
    events: DataFrame, min_events: int = 10, tally: EventAggregator = EVENT_AGGREGATOR
) -> DataFrame:
    """Compute event count and mean tone for each language group with at least ``min_events`` events."""
    return _volume_and_tone(events, "media_lang_group", tally=tally).filter(
        F.col("nb_events") >= min_events
    )


def source_tone_gap(
    events: DataFrame,
    notable_gap: float = 0.5,
    tally: EventAggregator = EVENT_AGGREGATOR,
) -> DataFrame:
    """Return one row with the gap between international and national tone, its direction and whether it is notable."""
    stats = events.agg(
        tally.count(F.col("source_type") == NATIONAL).alias("national_events"),
        tally.count(F.col("source_type") == INTERNATIONAL).alias(
            "international_events"
        ),
        _mean_tone_of(NATIONAL, tally).alias("national_tone"),
        _mean_tone_of(INTERNATIONAL, tally).alias("international_tone"),
    )
    tone_diff = F.col("international_tone") - F.col("national_tone")
    return stats.withColumns(
        {
            "gap": F.abs(tone_diff),
            "notable": F.abs(tone_diff) > notable_gap,
            "direction": F.when(tone_diff < 0, "plus negative").when(
                tone_diff >= 0, "plus positive"
            ),
        }
    )


def monthly_source_divergence(events: DataFrame) -> DataFrame:
    """Compute each source type's mean tone per month of occurrence. ``ecart`` is national minus international."""
    monthly_tone = events.groupBy("event_month").agg(
        _mean_tone_of(NATIONAL).alias("nationale"),
        _mean_tone_of(INTERNATIONAL).alias("internationale"),
    )
    return monthly_tone.withColumn(
        "ecart", F.col("nationale") - F.col("internationale")
    )


def tone_distribution(events: DataFrame) -> DataFrame:
    """Build a frequency table of tones per source type, with event counts, article counts and sorted positions.

    Exact quantiles are computed from this table. Spark's ``percentile`` would collect all tones of a source type,
    which is most of the data, in one task.
    """
    tone_counts = events.groupBy("source_type", "avgtone").agg(
        F.count("*").alias("events"),
        F.count("avgtone").alias("toned"),
        F.sum("numarticles").alias("articles"),
    )
    return with_group_positions(tone_counts, ["source_type"], "avgtone", weight="toned")


def source_summary(tone_counts: DataFrame) -> DataFrame:
    """Compute mean and exact median tone, article count and event count per source type.

    Takes the output of :func:`tone_distribution`.
    """
    return tone_counts.groupBy("source_type").agg(
        F.try_divide(F.sum(F.col("avgtone") * F.col("toned")), F.sum("toned")).alias(
            "avg_tone"
        ),
        quantile("avgtone", 0.5, "toned").alias("median_tone"),
        F.zeroifnull(F.sum("articles")).alias("nb_articles"),
        F.sum("events").alias("nb_events"),
    )


def tone_box_stats(tone_counts: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per source type from :func:`tone_distribution`."""
    non_null_tones = tone_counts.filter("toned > 0")
    quartiles = [
        quantile("avgtone", probability, "toned").alias(name)
        for name, probability in QUARTILES.items()
    ]
    # Safe to broadcast: one row for each of the two source types.
    source_quartiles = F.broadcast(
        non_null_tones.groupBy("source_type").agg(*quartiles)
    )
    whisker_length = WHISKER_IQR_FACTOR * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("avgtone").between(
        F.col("q1") - whisker_length, F.col("q3") + whisker_length
    )
    return (
        non_null_tones.join(source_quartiles, "source_type")
        .groupBy("source_type")
        .agg(
            F.sum("toned").alias("nb_toned"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(F.when(is_inlier, F.col("avgtone"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("avgtone"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("toned"))).alias("nb_outliers"),
        )
    )


def approx_outlet_tone_quartiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate tone quartiles per outlet from mergeable sketches, with a rank error of about ``1 / accuracy``."""
    estimates = F.percentile_approx("avgtone", list(QUARTILES.values()), accuracy)
    return (
        events.filter(F.isnotnull("avgtone"))
        .groupBy("source_domain")
        .agg(
            F.count("*").alias("nb_toned"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
    )


def approx_weekly_reach(events: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Compute weekly event counts and approximate distinct counts of articles, outlets and actors.

    HyperLogLog sketches with ``2 ** sketch_bits`` registers are shuffled instead of the values; their
    standard error is 0.6 percent by default.
    """

    def approx_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.nullif(column, F.lit("")), sketch_bits)
        )

    return group_by_period(events, "semaine").agg(
        F.count("*").alias("volume"),
        approx_distinct("sourceurl").alias("nb_urls"),
        approx_distinct("source_domain").alias("nb_outlets"),
        approx_distinct("actor1name").alias("nb_actors"),
    )


def _volume_and_tone(
    events: DataFrame, *keys: str, tally: EventAggregator = EVENT_AGGREGATOR
) -> DataFrame:
    return events.groupBy(*keys).agg(
        tally.count().alias("nb_events"), tally.mean("avgtone").alias("tone_moyen")
    )


def _mean_tone_of(
    source_type: str, tally: EventAggregator = EVENT_AGGREGATOR
) -> Column:
    return tally.mean("avgtone", F.col("source_type") == source_type)
