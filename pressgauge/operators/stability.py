"""Country stability metrics: the stability index over time and an alternative measure, the product score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions import labels, scores
from pressgauge.functions.tallies import EVENT_AGGREGATOR, EventAggregator
from pressgauge.functions.values import percent
from pressgauge.operators.grouping import group_by_period
from pressgauge.operators.scaling import minmax_scale, scaled_means


def monthly_stability(
    events: DataFrame, tally: EventAggregator = EVENT_AGGREGATOR
) -> DataFrame:
    """Return monthly mean impact, tone and stability, and the absolute difference between mean impact and tone."""
    monthly_stats = group_by_period(events, "mois").agg(
        tally.mean("goldsteinscale").alias("goldstein"),
        tally.mean("avgtone").alias("tone"),
        tally.mean("stability_index").alias("stability"),
    )
    return monthly_stats.withColumn("gap", F.abs(F.col("goldstein") - F.col("tone")))


def hidden_tensions(events: DataFrame) -> DataFrame:
    """Count the events that the stability index penalises for tone-impact divergence, by month and pillar.

    ``covered_harshly`` counts events with a tone far below their impact, and ``covered_kindly`` those far above it.
    ``pct_penalised`` is their combined percentage of the events with a tone.
    """
    with_divergence = events.withColumn("_gap", scores.divergence())
    return group_by_period(with_divergence, "mois", "pilier").agg(
        F.count("_gap").alias("nb_toned"),
        F.count_if(F.col("_gap") > scores.DIVERGENCE_LIMIT).alias("covered_harshly"),
        F.count_if(F.col("_gap") < -scores.DIVERGENCE_LIMIT).alias("covered_kindly"),
        percent(
            F.count_if(F.abs("_gap") > scores.DIVERGENCE_LIMIT), F.count("_gap")
        ).alias("pct_penalised"),
    )


def stability_change(monthly_stats: DataFrame) -> DataFrame:
    """Return the first-to-last-month change in :func:`monthly_stability` output; empty with fewer than two months."""
    return _with_stability_change(monthly_stats.agg(*_first_and_last_month())).filter(
        "first_month < last_month"
    )


def stability_by(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return volume, mean stability, its status and its first-to-last-month change per group, such as a country."""
    monthly_stats = group_by_period(events, "mois", *by).agg(
        F.count("*").alias("events"),
        F.sum("stability_index").alias("points"),
        F.count("stability_index").alias("scored"),
        F.avg("stability_index").alias("stability"),
    )
    avg_stability = F.try_divide(F.sum("points"), F.sum("scored"))
    group_stats = monthly_stats.groupBy(*by).agg(
        F.sum("events").alias("nb_events"),
        avg_stability.alias("avg_stability"),
        labels.STABILITY_STATUS_SCALE(avg_stability).alias("stability_status"),
        *_first_and_last_month(),
    )
    return _with_stability_change(group_stats)


def product_score(events: DataFrame) -> DataFrame:
    """Add ``product_raw`` (impact times tone) and ``product_score`` (that product scaled to 0-100 over all events)."""
    return minmax_scale(
        events.withColumn("product_raw", scores.raw_impact_tone_product()),
        "product_raw",
        "product_score",
    )


def monthly_product_score(events: DataFrame) -> DataFrame:
    """Return mean product score, tone and impact, and the event count per month of occurrence."""
    return scaled_means(
        events,
        ["event_month"],
        scores.raw_impact_tone_product(),
        "product_score",
        F.avg("avgtone").alias("avg_tone"),
        F.avg("goldsteinscale").alias("avg_goldstein"),
        F.count("*").alias("nb_events"),
    )


def current_product_score(events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return one row with the mean product score and its label for events at most ``lookback_days`` before the latest.

    Scores are scaled over all events, not just the recent ones.
    """
    product = scores.raw_impact_tone_product()
    daily_scores = scaled_means(
        events,
        ["event_day"],
        product,
        "score",
        F.count("*").alias("events"),
        F.count(product).alias("scored"),
    )
    age_days = F.datediff(F.max("event_day").over(Window.partitionBy()), "event_day")
    recent_days = daily_scores.withColumn("age", age_days).filter(
        F.col("age") <= lookback_days
    )
    score = F.try_divide(F.sum(F.col("score") * F.col("scored")), F.sum("scored"))
    return recent_days.agg(
        F.max("event_day").alias("latest_day"),
        F.zeroifnull(F.sum("events")).alias("nb_events"),
        score.alias("current_score"),
        labels.PRODUCT_STATUS_SCALE(score).alias("current_label"),
    )


def _first_and_last_month() -> list[Column]:
    return [
        F.min("mois").alias("first_month"),
        F.max("mois").alias("last_month"),
        F.min_by("stability", "mois").alias("first_stability"),
        F.max_by("stability", "mois").alias("last_stability"),
    ]


def _with_stability_change(df: DataFrame) -> DataFrame:
    delta = F.when(
        F.col("first_month") < F.col("last_month"),
        F.col("last_stability") - F.col("first_stability"),
    )
    direction = F.when(delta > 0, "progresse").when(delta <= 0, "recule")
    return df.withColumns({"stability_change": F.abs(delta), "direction": direction})
