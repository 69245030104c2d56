"""Statistics over a time series that is already aggregated to one row per period.

Series length depends on the date range rather than the event count, so a window can safely span a whole series.
Periods without events are absent: gaps are not filled. ``by`` names the columns that identify each
series, such as a country.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Decimal type used to sum and square volumes without rounding.
EXACT_DECIMAL_TYPE = "decimal(19,0)"


def rolling_mean(
    measure: str, period_col: str, window_size: int, by: Sequence[str] = ()
) -> Column:
    """Return a measure's trailing mean over up to ``window_size`` periods, including the current one."""
    return F.avg(measure).over(
        Window.partitionBy(*by).orderBy(period_col).rowsBetween(1 - window_size, 0)
    )


def with_z_score(
    series: DataFrame, volume_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``z_score`` of an integer volume within its series, using the sample standard deviation.

    It is null if the standard deviation is 0 or undefined. Short series can fall exactly on alert thresholds
    (volumes 1, 1, 1, 2 give 1.5), where floating-point error could change the alert. ``(2z)^2`` is therefore
    computed as a ratio of integers, which makes every multiple of 0.5 exact. The calculation falls back to
    floating point only if it overflows 38 digits.
    """
    series_window = Window.partitionBy(*by)
    decimal_volume = F.col(volume_col).cast(EXACT_DECIMAL_TYPE)
    moments = series.withColumns(
        {
            "_periods": F.count(volume_col).over(series_window),
            "_sum": F.sum(decimal_volume).over(series_window),
            "_squares": F.try_sum(decimal_volume * decimal_volume).over(series_window),
            "_estimate": F.try_divide(
                F.col(volume_col) - F.avg(volume_col).over(series_window),
                F.stddev(volume_col).over(series_window),
            ),
        }
    )
    score = z_score(
        *map(F.col, (volume_col, "_periods", "_sum", "_squares", "_estimate"))
    )
    return moments.select(*series.columns, score.alias("z_score"))


def z_score(
    volume: Column, count: Column, total: Column, sum_squares: Column, fallback: Column
) -> Column:
    """Compute a volume's z-score from its series' count, sum and sum of squares, using ``fallback`` on overflow."""
    scaled_deviation = count * volume.cast(EXACT_DECIMAL_TYPE) - total
    numerator = _try_product(scaled_deviation, scaled_deviation, 4 * (count - 1))
    denominator = _try_product(
        count, _try_product(count, sum_squares) - _try_product(total, total)
    )
    remainder = F.try_mod(numerator, denominator)
    quotient = F.try_divide(numerator - remainder, denominator).cast("double")
    score = (
        F.signum(scaled_deviation)
        * F.sqrt(quotient + F.try_divide(remainder.cast("double"), denominator))
        / 2
    )
    return F.coalesce(score, F.when(~denominator.eqNullSafe(0), fallback))


def _try_product(*factors: Column) -> Column:
    return reduce(F.try_multiply, factors)
