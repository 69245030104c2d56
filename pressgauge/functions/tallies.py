"""Count and mean expressions over event-level or pre-aggregated rows.

An analysis built on these aggregators returns the same result for individual events and for the dashboard cube.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.functions import scores
from pressgauge.functions.values import percent


class EventAggregator:
    """Builds aggregate expressions over event-level rows, optionally filtered by ``condition``."""

    def count(self, condition: Column | None = None) -> Column:
        """Count events."""
        return F.count("*") if condition is None else F.count_if(condition)

    def mean(self, measure: str, condition: Column | None = None) -> Column:
        """Return the mean impact, tone or stability, ignoring nulls."""
        return F.avg(_mask_column(measure, condition))

    def conflicts(self) -> Column:
        """Count verbal and material conflict events."""
        return self.count(scores.is_conflict())

    def percent(self, event_count: Column) -> Column:
        """Return ``event_count`` as a percentage of all events."""
        return percent(event_count, self.count())


class RollupAggregator(EventAggregator):
    """Builds the same aggregates over rows pre-aggregated with :meth:`totals`."""

    # Maps each measure to its (sum, non-null count) columns. Stability is null without a tone, so they share a count.
    PARTS = {
        scores.IMPACT_COL: ("goldstein_sum", "nb_events"),
        scores.TONE_COL: ("tone_sum", "toned_events"),
        "stability_index": ("stability_sum", "toned_events"),
    }

    def totals(self) -> dict[str, Column]:
        """Return the aggregate expressions that roll up cleaned events, keyed by output column."""
        return {
            "nb_events": EVENT_AGGREGATOR.count(),
            "conflict_events": EVENT_AGGREGATOR.conflicts(),
            "toned_events": F.count(scores.TONE_COL),
            **{
                sum_col: F.zeroifnull(F.sum(measure))
                for measure, (sum_col, _) in self.PARTS.items()
            },
        }

    def count(self, condition: Column | None = None) -> Column:
        return F.zeroifnull(F.sum(_mask_column("nb_events", condition)))

    def mean(self, measure: str, condition: Column | None = None) -> Column:
        return F.try_divide(
            *(
                F.sum(_mask_column(col_name, condition))
                for col_name in self.PARTS[measure]
            )
        )

    def conflicts(self) -> Column:
        return F.zeroifnull(F.sum("conflict_events"))


def _mask_column(col_name: str, condition: Column | None) -> Column:
    return F.col(col_name) if condition is None else F.when(condition, F.col(col_name))


EVENT_AGGREGATOR = EventAggregator()
ROLLUP_AGGREGATOR = RollupAggregator()
