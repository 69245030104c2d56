"""Event overview reports: totals, breakdowns and monthly counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions import labels, scores
from pressgauge.functions.dates import to_calendar_date
from pressgauge.functions.tallies import EVENT_AGGREGATOR, EventAggregator
from pressgauge.functions.values import percent
from pressgauge.operators.grouping import densify_matrix, group_by_period
from pressgauge.operators.ranking import top_n
from pressgauge.sources.schemas import EVENT_ID

ITEMS_PER_SECTION = 5

TOP_EVENT_COLUMNS = (
    EVENT_ID,
    "event_date",
    "eventrootcode",
    "actor1name",
    "actor2name",
    "goldsteinscale",
    "avgtone",
    "numarticles",
    "actiongeo_fullname",
    "sourceurl",
)


def dataset_summary(gold: DataFrame) -> DataFrame:
    """Return one row with the event count, date range, mean impact and tone, and geolocated event count."""
    return gold.agg(*_summary_measures())


def gold_summary(gold: DataFrame) -> DataFrame:
    """Compute :func:`dataset_summary` with percentages in one pass: overall and by pillar, sentiment and top 5 actors."""
    sections = {
        "total": F.lit("gold"),
        "pilier": F.col("pilier"),
        "sentiment": F.col("sentiment_proxy"),
        "acteur": F.col("actor1name"),
    }
    measure_cols = [
        F.lit(1).alias("_event"),
        "event_date",
        "goldsteinscale",
        "avgtone",
        "has_geo",
    ]
    items = gold.withColumns(sections).unpivot(
        measure_cols, list(sections), "section", "item"
    )
    # An uncounted placeholder guarantees a total row even when Gold is empty.
    placeholder = gold.sparkSession.sql("SELECT 'total' AS section, 'gold' AS item")
    items = items.unionByName(placeholder, allowMissingColumns=True)
    item_stats = items.groupBy("section", "item").agg(*_summary_measures("_event"))
    # Only the actor section can exceed the limit, which Spark applies within each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("section").orderBy(F.desc("nb_events"), "item")
    )
    top_items = item_stats.withColumn("_place", rank).filter(
        F.col("_place") <= ITEMS_PER_SECTION
    )
    share = percent("nb_events", F.max("nb_events").over(Window.partitionBy())).alias(
        "pct"
    )
    summary = top_items.select(
        "section", "item", "nb_events", share, *item_stats.columns[3:]
    )
    return summary.orderBy(
        F.array_position(F.lit(list(sections)), F.col("section")),
        F.desc("nb_events"),
        "item",
    )


def headline_kpis(
    events: DataFrame, tally: EventAggregator = EVENT_AGGREGATOR
) -> DataFrame:
    """Return one row with volume, mean tone, mean stability and its status, and the percentage of negative coverage."""
    kpis = events.agg(
        tally.count().alias("nb_events"),
        tally.mean("avgtone").alias("avg_tone"),
        tally.mean("stability_index").alias("avg_stability"),
        labels.STABILITY_STATUS_SCALE(tally.mean("stability_index")).alias(
            "stability_status"
        ),
        tally.count(scores.is_negative()).alias("negative_events"),
        tally.percent(tally.count(scores.is_negative())).alias("pct_negative"),
    )
    return kpis.withColumns(
        {
            "tone_is_negative": F.col("avg_tone") < 0,
            "mostly_negative": F.col("pct_negative") > 50,
        }
    )


def value_distribution(events: DataFrame, *columns: str) -> DataFrame:
    """Compute the count and percentage of each non-null value (``item``) per string column (``dimension``) in one pass."""
    items = events.unpivot([], list(columns), "dimension", "item").filter(
        F.isnotnull("item")
    )
    counts = items.groupBy("dimension", "item").agg(F.count("*").alias("nb_events"))
    shares = counts.withColumn(
        "pct",
        percent("nb_events", F.sum("nb_events").over(Window.partitionBy("dimension"))),
    )
    return shares.orderBy("dimension", F.desc("nb_events"), "item")


def top_events(gold: DataFrame, limit: int = 10) -> DataFrame:
    """Return the events with the most articles, breaking ties by lowest event ID."""
    return top_n(
        gold.select(*TOP_EVENT_COLUMNS), limit, F.desc("numarticles"), EVENT_ID
    )


def monthly_summary(gold: DataFrame) -> DataFrame:
    """Return mean impact and tone, and article, mention and event counts per recording month."""
    return group_by_period(gold, "period").agg(
        F.avg("goldsteinscale").alias("goldstein_mean"),
        F.avg("avgtone").alias("tone_mean"),
        F.zeroifnull(F.sum("numarticles")).alias("articles_total"),
        F.zeroifnull(F.sum("nummentions")).alias("mentions_total"),
        F.count("*").alias("event_count"),
    )


def monthly_quad_counts(
    events: DataFrame, tally: EventAggregator = EVENT_AGGREGATOR
) -> DataFrame:
    """Count events by recording month and quad class (type of cooperation or conflict)."""
    return group_by_period(events, "mois", "quad_class_label").agg(
        tally.count().alias("nb_events")
    )


def quad_month_matrix(events: DataFrame) -> DataFrame:
    """Count events by quad class and month of occurrence, including combinations with no events."""
    label = labels.quad_class_label("quadclass", unknown="Autre").alias(
        "quad_class_label"
    )
    counts = events.groupBy(label, "event_month").agg(F.count("*").alias("nb_events"))
    return densify_matrix(counts, "quad_class_label", "event_month")


def monthly_sentiment_share(events: DataFrame) -> DataFrame:
    """Count events by month and sentiment, with the percentage of the monthly total rounded to one decimal."""
    counts = (
        events.groupBy("mois", "sentiment_proxy")
        .agg(F.count("*").alias("nb_events"))
        .dropna()
    )
    share = percent("nb_events", F.sum("nb_events").over(Window.partitionBy("mois")))
    return counts.withColumn("pct", F.bround(share, 1))


def reporting_lag(events: DataFrame) -> DataFrame:
    """Count events by days from occurrence to recording, with the cumulative percentage recorded.

    Shows how long late-arriving events keep changing daily metrics, and how far event and recording dates differ.
    """
    lags = events.groupBy(F.datediff("event_date", "event_day").alias("lag_days")).agg(
        F.count("*").alias("nb_events")
    )
    cumulative = F.sum("nb_events").over(Window.orderBy("lag_days"))
    total = F.sum("nb_events").over(Window.partitionBy())
    return lags.withColumn("pct_recorded", percent(cumulative, total))


def _summary_measures(count_col: str = "*") -> list[Column]:
    return [
        F.count(count_col).alias("nb_events"),
        to_calendar_date(F.min("event_date")).alias("first_day"),
        to_calendar_date(F.max("event_date")).alias("last_day"),
        F.avg("goldsteinscale").alias("goldstein_mean"),
        F.avg("avgtone").alias("tone_mean"),
        F.count_if("has_geo").alias("geo_events"),
    ]
