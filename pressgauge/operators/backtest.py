"""Backtest the early warning signal by replaying it for each past day on the events recorded up to that day.

Events often arrive days late, so a day's volume keeps growing. Instead of rebuilding the whole series for each day,
the backtest applies revisions incrementally to its count, sum and sum of squares, and looks up only its last fourteen
days. The cost is one pass over the events plus work linear in the number of revisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions import labels
from pressgauge.functions.dates import to_calendar_date
from pressgauge.functions.values import percent
from pressgauge.operators.series import EXACT_DECIMAL_TYPE, with_z_score, z_score
from pressgauge.operators.signals import SMOOTHING_DAYS
from pressgauge.sources.scratch import materialize

RECENT_DAYS = 2 * SMOOTHING_DAYS


def backtest_early_warning(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare the point-in-time warning for each recording date (``as_of``) with the result on complete data.

    The warning matches :func:`signals.weak_signal` on the ``known_days`` available at the time. The ``final``
    columns score the same ``event_day`` using all events, and ``revised`` flags a change in status.
    """
    increments = events.groupBy(
        *by, "event_day", to_calendar_date("event_date").alias("as_of")
    )
    increments = increments.agg(F.zeroifnull(F.sum("numarticles")).alias("added"))
    revision_window = Window.partitionBy(*by, "event_day").orderBy("as_of")
    revisions = increments.withColumns(
        {
            "volume": F.sum("added").over(revision_window),
            "is_new": F.row_number().over(revision_window) == 1,
        }
    )
    revisions = materialize(revisions, "revisions")

    moments = _series_moments(revisions, by)
    volume = F.col("volume_articles")
    snapshots = moments.join(_recent_volumes(revisions, by), [*by, "as_of"])
    approx_score = F.try_divide(volume - F.col("mean"), F.col("deviation"))
    score = z_score(
        volume, F.col("known_days"), F.col("total"), F.col("squares"), approx_score
    )

    final = revisions.groupBy(*by, "event_day").agg(
        F.sum("added").alias("final_volume")
    )
    final = with_z_score(final, "final_volume", by).withColumnRenamed(
        "z_score", "final_z"
    )
    status = labels.DAILY_ALERT_SCALE("z_score")
    final_status = labels.DAILY_ALERT_SCALE("final_z")
    scored = snapshots.withColumn("z_score", score).join(final, [*by, "event_day"])
    return scored.select(
        *by,
        "as_of",
        "known_days",
        "event_day",
        "volume_articles",
        "z_score",
        F.zeroifnull(
            percent(F.col("last_7d") - F.col("previous_7d"), "previous_7d")
        ).alias("trend_pct"),
        status.alias("alert_status"),
        "final_volume",
        "final_z",
        final_status.alias("final_status"),
        (~status.eqNullSafe(final_status)).alias("revised"),
    )


def warning_reliability(backtest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the confirmed, false and missed warnings in the output of :func:`backtest_early_warning`.

    Any status above the lowest counts as a warning.
    """
    predicted, actual = (
        _is_warning(F.col(name)) for name in ("alert_status", "final_status")
    )
    true_positives = F.count_if(predicted & actual)
    return backtest.groupBy(*by).agg(
        F.count("*").alias("nb_days"),
        F.count_if("revised").alias("nb_revised"),
        true_positives.alias("confirmed_warnings"),
        F.count_if(predicted & ~actual).alias("false_warnings"),
        F.count_if(~predicted & actual).alias("missed_warnings"),
        percent(true_positives, F.count_if(predicted)).alias("pct_confirmed"),
        percent(true_positives, F.count_if(actual)).alias("pct_caught"),
    )


def _series_moments(revisions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact count, sum and sum of squares per ``as_of``, plus mean and standard deviation as doubles."""

    def square_increment(data_type: str) -> Column:
        added = F.col("added").cast(data_type)
        volume = F.col("volume").cast(data_type)
        return F.try_multiply(added, volume + volume - added)

    running_window = Window.partitionBy(*by).orderBy("as_of")
    deltas = {
        "known_days": F.col("is_new").cast("int"),
        "total": F.col("added").cast(EXACT_DECIMAL_TYPE),
    }
    deltas |= {
        "squares": square_increment(EXACT_DECIMAL_TYPE),
        "rough_squares": square_increment("double"),
    }
    daily_deltas = revisions.groupBy(*by, "as_of").agg(
        *(F.try_sum(delta).alias(name) for name, delta in deltas.items())
    )
    # A sum that overflows is null, so propagate the null to all later running totals.
    totals = {
        name: F.when(
            F.every(F.isnotnull(name)).over(running_window),
            F.try_sum(name).over(running_window),
        )
        for name in deltas
    }
    day_count = F.col("known_days")
    mean = F.col("total").cast("double") / F.col("known_days")
    variance = F.try_divide(
        F.greatest(F.col("rough_squares") - day_count * mean * mean, F.lit(0.0)),
        day_count - 1,
    )
    return daily_deltas.withColumns(totals).withColumns(
        {"mean": mean, "deviation": F.sqrt(variance)}
    )


def _recent_volumes(revisions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest ``event_day``, its volume and the two averages used for the trend, per ``as_of``."""
    lookups = _recent_days(revisions, by).withColumn("nb_recent", F.size("recent"))
    lookups = lookups.select(
        *by, "as_of", "nb_recent", F.posexplode("recent").alias("age", "event_day")
    )
    running_volume = F.sum("added").over(
        Window.partitionBy(*by, "event_day").orderBy("as_of")
    )
    as_of_volumes = lookups.unionByName(revisions, allowMissingColumns=True).withColumn(
        "volume", running_volume
    )
    age, volume = F.col("age"), F.col("volume")
    recent = as_of_volumes.filter(age.isNotNull()).groupBy(*by, "as_of")
    return recent.agg(
        F.max("event_day").alias("event_day"),
        F.min_by(volume, age).alias("volume_articles"),
        F.avg(F.when(age < SMOOTHING_DAYS, volume)).alias("last_7d"),
        F.avg(F.when(age >= F.col("nb_recent") - SMOOTHING_DAYS, volume)).alias(
            "previous_7d"
        ),
    )


def _recent_days(revisions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect the most recent event days known at each ``as_of`` into ``recent``, latest first.

    Days can arrive out of order, so this is a running top-N. The first rank is a running maximum. Each new day is
    compared with it, the earlier of the two becomes the candidate for the second rank, and so on.
    """
    new_days = revisions.select(
        *by, "as_of", F.when(F.col("is_new"), F.col("event_day")).alias("entered")
    ).distinct()
    arrival_window = Window.partitionBy(*by).orderBy("as_of", "entered")
    rank_cols = [f"place{rank}" for rank in range(RECENT_DAYS)]
    candidate = F.col("contender")
    ranked = new_days.withColumn("contender", F.col("entered"))
    for rank_col in rank_cols:
        previous_max = F.max(candidate).over(
            arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        next_candidate = F.when(candidate < previous_max, candidate).when(
            candidate > previous_max, previous_max
        )
        ranked = ranked.withColumns(
            {rank_col: F.greatest(previous_max, candidate), "contender": next_candidate}
        )
    return ranked.groupBy(*by, "as_of").agg(
        F.array_compact(F.array(*map(F.max, rank_cols))).alias("recent")
    )


def _is_warning(status: Column) -> Column:
    return F.coalesce(status != labels.DAILY_ALERT_SCALE.rest, F.lit(False))
