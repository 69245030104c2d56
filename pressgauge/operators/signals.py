"""Coverage anomaly detection: weekly and daily anomalies, the alert feed and the early warning signal.

Each period is scored against the whole input, including itself, so filter events first to score within a
selection. Functions that take ``by`` score each series, such as a country, independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions import labels, scores
from pressgauge.functions.tallies import EVENT_AGGREGATOR, EventAggregator
from pressgauge.functions.values import percent
from pressgauge.operators.grouping import profile_groups
from pressgauge.operators.ranking import top_n
from pressgauge.operators.series import rolling_mean, with_z_score

# Exclusive z-score thresholds for entering the weekly alert feed, for a peak and for a severe peak.
# The feed threshold applies to the absolute z-score, so dips qualify too.
UNUSUAL_Z_THRESHOLD = 1.5
PEAK_Z_THRESHOLD = 2
SEVERE_Z_THRESHOLD = 3

SMOOTHING_WEEKS = 4
SMOOTHING_DAYS = 7

# Context for an unusual week: maps each output column to the event column whose dominant value it holds.
WEEK_CONTEXT = {
    "type_dominant": "event_root_label",
    "acteur_principal": "actor1name",
    "lieu_principal": "actiongeo_fullname",
    "pilier": "pilier",
}


def weekly_profile(
    events: DataFrame, by: Sequence[str] = (), tally: EventAggregator = EVENT_AGGREGATOR
) -> DataFrame:
    """Return volume, mean tone, impact and stability, and the conflict percentage per recording week."""
    return (
        _filter_known_week(events)
        .groupBy(*by, "semaine")
        .agg(
            tally.count().alias("volume"),
            tally.mean("avgtone").alias("tone_moyen"),
            tally.mean("goldsteinscale").alias("goldstein_moyen"),
            tally.mean("stability_index").alias("stability_moyen"),
            tally.percent(tally.conflicts()).alias("pct_conflit"),
        )
    )


def score_weeks(weekly_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the z-score of each week's ``volume``, its moving average and its alert level."""
    return with_z_score(weekly_stats, "volume", by).withColumns(
        {
            "z_score": F.zeroifnull("z_score"),
            "volume_ma4": rolling_mean("volume", "semaine", SMOOTHING_WEEKS, by),
            "alerte": labels.WEEKLY_ALERT_SCALE(F.zeroifnull("z_score")),
        }
    )


def weekly_anomalies(
    events: DataFrame, by: Sequence[str] = (), tally: EventAggregator = EVENT_AGGREGATOR
) -> DataFrame:
    """Return weekly profiles with z-scores and alert levels. A constant series has a z-score of 0 throughout."""
    return score_weeks(weekly_profile(events, by, tally), by)


def peak_week(weekly_stats: DataFrame) -> DataFrame:
    """Return the highest peak in :func:`weekly_anomalies` output, if any, and its ratio to the mean weekly volume."""
    ratio = F.col("volume") / F.avg("volume").over(Window.partitionBy())
    peaks = weekly_stats.withColumn("peak_ratio", ratio).filter(
        F.col("z_score") > PEAK_Z_THRESHOLD
    )
    top_peak = peaks.orderBy(F.desc("volume"), "semaine").limit(1)
    return top_peak.select(
        F.col("semaine").alias("peak_week"),
        F.col("volume").alias("peak_volume"),
        F.col("z_score").alias("peak_z"),
        "peak_ratio",
        (F.col("z_score") > SEVERE_Z_THRESHOLD).alias("peak_severe"),
    )


def weekly_volumes(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count events per recording week."""
    return (
        _filter_known_week(events)
        .groupBy(*by, "semaine")
        .agg(F.count("*").alias("volume"))
    )


def rank_unusual_weeks(
    weekly_stats: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Score weeks by ``volume`` and rank the unusual ones by signed z-score, so ``limit`` drops dips first."""
    anomalies = score_weeks(weekly_stats, by).filter(
        F.abs("z_score") > UNUSUAL_Z_THRESHOLD
    )
    ranking = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc("volume"), "semaine")
    )
    return anomalies.withColumn("ranking", ranking).filter(F.col("ranking") <= limit)


def unusual_weeks(
    events: DataFrame, limit: int = 10, by: Sequence[str] = (), stored: bool = False
) -> DataFrame:
    """Return the most unusual weeks with their dominant event type, actor, location and pillar.

    Set ``stored`` if events are materialized and cheap to read twice: weeks are ranked by count first, and only the
    selected ones are profiled. Otherwise all weeks are profiled in a single pass.
    """
    keys = [*by, "semaine"]
    means = {"tone_moyen": "avgtone", "pct_conflit": scores.conflict_indicator_pct()}
    if stored:
        # Safe to broadcast: there are at most ``limit`` weeks per series.
        top_weeks = F.broadcast(
            rank_unusual_weeks(weekly_volumes(events, by), limit, by)
        )
        anomalies = profile_groups(
            events.join(top_weeks, keys), top_weeks.columns, WEEK_CONTEXT, means
        )
    else:
        profiles = profile_groups(_filter_known_week(events), keys, WEEK_CONTEXT, means)
        anomalies = rank_unusual_weeks(
            profiles.withColumnRenamed("nb_events", "volume"), limit, by
        )
    return anomalies.select(
        *keys, "ranking", "volume", "z_score", *means, "alerte", *WEEK_CONTEXT
    )


def alert_feed(
    events: DataFrame, limit: int = 10, by: Sequence[str] = (), stored: bool = False
) -> DataFrame:
    """Round :func:`unusual_weeks` for display, adding a badge and a tension label based on the rounded conflict share."""
    rounded = unusual_weeks(events, limit, by, stored).withColumns(
        {
            "z_score": F.bround("z_score", 1),
            "tone_moyen": F.bround("tone_moyen", 2),
            "pct_conflit": F.bround("pct_conflit", 0),
        }
    )
    return rounded.withColumns(
        {
            "badge": labels.alert_badge("alerte"),
            "tension": labels.WEEKLY_CONFLICT_SCALE("pct_conflit"),
        }
    )


def alert_counts(feed: DataFrame) -> DataFrame:
    """Return one row counting the weeks in an alert feed, in total and at each of the two highest alert levels."""
    return feed.agg(
        F.count("*").alias("nb_periods"),
        F.count_if(F.col("alerte") == "Alerte").alias("nb_alertes"),
        F.count_if(F.col("alerte") == "Vigilance").alias("nb_vigilances"),
    )


def daily_profile(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return article and event counts, and mean tone and impact per day of occurrence."""
    return events.groupBy(*by, "event_day").agg(
        F.zeroifnull(F.sum("numarticles")).alias("volume_articles"),
        F.count("*").alias("nb_events"),
        F.avg("avgtone").alias("avg_tone"),
        F.avg("goldsteinscale").alias("avg_goldstein"),
    )


def daily_anomalies(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return daily profiles with the moving average and z-score of article volume, and an anomaly flag.

    Unlike in :func:`weekly_anomalies`, a constant series has null z-scores.
    """
    moving_avg = rolling_mean("volume_articles", "event_day", SMOOTHING_DAYS, by)
    daily_stats = with_z_score(
        daily_profile(events, by).withColumn("rolling_7j", moving_avg),
        "volume_articles",
        by,
    )
    series_window = Window.partitionBy(*by)
    threshold = F.avg("volume_articles").over(
        series_window
    ) + PEAK_Z_THRESHOLD * F.stddev("volume_articles").over(series_window)
    return daily_stats.withColumns(
        {
            "volume_threshold": threshold,
            "is_anomaly": F.zeroifnull("z_score") > PEAK_Z_THRESHOLD,
        }
    )


def top_daily_peaks(daily_stats: DataFrame, limit: int = 5) -> DataFrame:
    """Return the days flagged by :func:`daily_anomalies` with the most articles, breaking ties by earliest date."""
    peaks = daily_stats.filter("is_anomaly").select(
        "event_day", "volume_articles", "z_score"
    )
    return top_n(peaks, limit, F.desc("volume_articles"), "event_day")


def weak_signal(daily_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest day's alert status and the seven-day trend from :func:`daily_anomalies` output.

    The trend compares the last seven days with the first seven of the last fourteen; these overlap in a shorter series.
    """
    series_window = Window.partitionBy(*by)
    recency_rank = F.row_number().over(series_window.orderBy(F.desc("event_day")))
    recent_days = daily_stats.withColumn("_age", recency_rank).filter(
        F.col("_age") <= 2 * SMOOTHING_DAYS
    )
    forward_window = series_window.orderBy("event_day").rowsBetween(
        0, SMOOTHING_DAYS - 1
    )
    forward_means = recent_days.withColumn(
        "_ahead", F.avg("volume_articles").over(forward_window)
    )
    latest = forward_means.withColumn(
        "previous_7d", F.max_by("_ahead", "_age").over(series_window)
    ).filter("_age = 1")
    return latest.select(
        *by,
        "event_day",
        "volume_articles",
        "rolling_7j",
        "z_score",
        F.col("rolling_7j").alias("last_7d"),
        "previous_7d",
        F.zeroifnull(
            percent(F.col("rolling_7j") - F.col("previous_7d"), "previous_7d")
        ).alias("trend_pct"),
        labels.DAILY_ALERT_SCALE("z_score").alias("alert_status"),
    )


def _filter_known_week(events: DataFrame) -> DataFrame:
    """Drop events with a null week, which would form their own group and distort the baseline."""
    return events.filter(F.isnotnull("semaine"))
