"""Weekly and daily anomaly detection, for the home country and for all countries."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.operators import backtest, signals
from pressgauge.operators.enrichment import filter_known_day
from pressgauge.operators.selection import Selection, filter_events
from pressgauge.queries.inputs import (
    WATCH_LIST,
    read_country_events,
    read_dated_events,
    read_serving_events,
)

FEED_INPUT_COLUMNS = ("semaine", "event_root_label", "pilier")


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, tone, impact, stability and conflict share by week."""
    return signals.weekly_profile(
        read_serving_events(spark, data_dir, "semaine", "stability_index")
    )


def weekly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks with unusually high or low event volume."""
    return signals.score_weeks(weekly_profile(spark, data_dir))


def peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-volume week that raised an alert, with its ratio to the weekly mean."""
    return signals.peak_week(weekly_anomalies(spark, data_dir))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 anomalous weeks with their most frequent event type, actor, location and pillar."""
    return signals.alert_feed(read_serving_events(spark, data_dir, *FEED_INPUT_COLUMNS))


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weeks in the alert feed by alert level."""
    weekly_volumes = signals.weekly_volumes(
        read_serving_events(spark, data_dir, "semaine")
    )
    return signals.alert_counts(signals.rank_unusual_weeks(weekly_volumes))


def filtered_alert_feed(
    spark: SparkSession, data_dir: str, chosen: Selection = WATCH_LIST
) -> DataFrame:
    """Return the alert feed for a dashboard selection, using only the filtered events as the baseline."""
    filtered_events = filter_events(
        read_serving_events(spark, data_dir, *FEED_INPUT_COLUMNS, "sentiment_proxy"),
        chosen,
    )
    return signals.alert_feed(filtered_events).drop("badge", "tension")


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate articles, events, tone and impact by day of occurrence."""
    return signals.daily_profile(read_dated_events(spark, data_dir))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily article volume with its moving average and an anomaly flag."""
    return signals.daily_anomalies(read_dated_events(spark, data_dir))


def top_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 anomalous days by article volume."""
    return signals.top_daily_peaks(daily_anomalies(spark, data_dir))


def weak_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the early warning: the latest day's alert status and the 7-day trend."""
    return signals.weak_signal(daily_anomalies(spark, data_dir))


def backtest_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the early warning as of each past day, and flag statuses revised by events recorded later."""
    return backtest.backtest_early_warning(read_dated_events(spark, data_dir))


def country_weekly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous weeks per country, using each country's own history as the baseline."""
    weekly_volumes = signals.weekly_volumes(
        read_country_events(spark, data_dir, "semaine"), by=["country"]
    )
    return signals.score_weeks(weekly_volumes, by=["country"])


def country_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 10 anomalous weeks with their most frequent event type, actor, location and pillar."""
    return signals.unusual_weeks(
        read_country_events(spark, data_dir, *FEED_INPUT_COLUMNS), by=["country"]
    )


def country_weak_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's early warning as of its own latest day."""
    daily_scores = signals.daily_anomalies(
        filter_known_day(read_country_events(spark, data_dir, "event_day")),
        by=["country"],
    )
    return signals.weak_signal(daily_scores, by=["country"]).drop("rolling_7j")


def country_warning_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the early warning and count confirmed, false and missed warnings per country."""
    events = filter_known_day(read_country_events(spark, data_dir, "event_day"))
    return backtest.warning_reliability(
        backtest.backtest_early_warning(events, by=["country"]), by=["country"]
    )
