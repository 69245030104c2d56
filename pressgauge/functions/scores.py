"""Scores that combine event impact (Goldstein scale) with coverage tone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName, as_column, clip, percent

IMPACT_COL = "goldsteinscale"
TONE_COL = "avgtone"

# Stability index parameters: input ranges, weights, and the penalty for a large gap between impact and tone.
IMPACT_RANGE = 10.0
TONE_RANGE = 15.0
IMPACT_WEIGHT = 0.6
TONE_WEIGHT = 0.4
DIVERGENCE_LIMIT = 40.0
DIVERGENCE_PENALTY = 10.0

# The quad classes that count as conflict, and the spellings of negative sentiment found in stored tables.
CONFLICT_CLASSES = (3, 4)
NEGATIVE_SENTIMENTS = ("négatif", "negatif")


def sentiment_score(tone: ColumnOrName = TONE_COL) -> Column:
    """Clip and rescale tone to the range [-1, 1]."""
    return clip(tone, -10.0, 10.0) / 10


def stability_index(
    impact: ColumnOrName = IMPACT_COL, tone: ColumnOrName = TONE_COL
) -> Column:
    """Compute perceived stability from 0 (critical) to 100 (stable), or null if either input is null.

    The index is a weighted mean of impact and tone, each normalized to 0-100. A large divergence between them,
    such as cooperation reported with hostility, is penalized as a sign of hidden tension.
    """
    impact_score = _normalize_score(impact, IMPACT_RANGE)
    tone_score = _normalize_score(tone, TONE_RANGE)
    penalty = F.when(
        F.abs(impact_score - tone_score) > DIVERGENCE_LIMIT, DIVERGENCE_PENALTY
    ).otherwise(0.0)
    return clip(
        IMPACT_WEIGHT * impact_score + TONE_WEIGHT * tone_score - penalty, 0.0, 100.0
    )


def divergence(
    impact: ColumnOrName = IMPACT_COL, tone: ColumnOrName = TONE_COL
) -> Column:
    """Return impact minus tone, each normalized to 0-100. Positive means coverage is more negative than the event."""
    return _normalize_score(impact, IMPACT_RANGE) - _normalize_score(tone, TONE_RANGE)


def raw_impact_tone_product(
    impact: ColumnOrName = IMPACT_COL, tone: ColumnOrName = TONE_COL
) -> Column:
    """Multiply impact by tone. The product is high when they agree, including violence with hostile coverage."""
    return as_column(impact) * as_column(tone)


def raw_tension(
    impact: ColumnOrName = IMPACT_COL, tone: ColumnOrName = TONE_COL
) -> Column:
    """Return the negated sum of impact and tone, treating nulls as zero (neutral)."""
    return 0.0 - F.zeroifnull(impact) - F.zeroifnull(tone)


def is_conflict() -> Column:
    """Check whether the event is a verbal or material conflict. Returns false for an unknown class."""
    return F.coalesce(F.col("quadclass").isin(*CONFLICT_CLASSES), F.lit(False))


def conflict_indicator_pct() -> Column:
    """Return 100 for conflict events and 0 otherwise, so that the mean is the conflict percentage."""
    return F.when(is_conflict(), 100.0).otherwise(0.0)


def is_negative() -> Column:
    """Check whether the event's coverage is labelled negative."""
    return F.col("sentiment_proxy").isin(*NEGATIVE_SENTIMENTS)


def percent_where(condition: Column) -> Column:
    """Aggregate to the percentage of rows matching ``condition``. Rows where it is null count in the denominator."""
    return percent(F.count_if(condition), F.count("*"))


def _normalize_score(value: ColumnOrName, limit: float) -> Column:
    return (clip(value, -limit, limit) + limit) / (2 * limit) * 100
