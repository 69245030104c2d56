"""Actor interaction and tone analysis: rankings of actors, actor pairs, actor types and countries.

Silver fills a missing target with ``UNKNOWN``, which is ranked like any other actor. Ranking ties are
broken by name in ascending code point order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions import labels, scores
from pressgauge.operators.grouping import densify_matrix, profile_groups
from pressgauge.operators.joins import with_label
from pressgauge.operators.ranking import top_n
from pressgauge.sources.codebook import DEFAULT_CODEBOOK, Codebook

HOME_COUNTRY = "BEN"

ACTOR_NAME_COLUMNS = ("actor1name", "actor2name")
ACTOR_TYPE_COLUMNS = ("actor1type1code", "actor2type1code")

# Maps each actor profile column to the event column whose most frequent value it holds.
ACTOR_CONTEXT = {
    "type_dominant": "event_root_label",
    "cible_principale": "actor2name",
    "lieu_principal": "actiongeo_fullname",
}


def top_actors(events: DataFrame, limit: int = 12) -> DataFrame:
    """Return the actors that initiate the most events."""
    counts = (
        events.groupBy("actor1name")
        .agg(F.count("actor1name").alias("nb_events"))
        .filter("nb_events > 0")
    )
    return top_n(counts, limit, F.desc("nb_events"), "actor1name")


def actor_profiles(events: DataFrame) -> DataFrame:
    """Profile each initiating actor: event count, mean tone, conflict rate, and modal event type, target and location."""
    means = {"tone_moyen": "avgtone", "pct_conflit": scores.conflict_indicator_pct()}
    return profile_groups(events, ["actor1name"], ACTOR_CONTEXT, means)


def actor_pairs(events: DataFrame, min_events: int = 5) -> DataFrame:
    """Aggregate event count, tone, Goldstein score and conflict rate per directed pair with at least ``min_events``."""
    pairs = events.groupBy(*ACTOR_NAME_COLUMNS).agg(
        F.count("*").alias("interactions"),
        F.avg("avgtone").alias("tone_moyen"),
        F.avg("goldsteinscale").alias("goldstein_moyen"),
        scores.percent_where(scores.is_conflict()).alias("pct_conflit"),
    )
    return pairs.filter(F.col("interactions") >= min_events)


def top_relations(events: DataFrame, limit: int = 15, min_events: int = 3) -> DataFrame:
    """Return the most frequent actor pairs, with each relation classified by its mean tone.

    ``most_tense`` flags the most frequent tense pair, which is not necessarily the one with the lowest tone.
    """
    ranked = top_n(
        actor_pairs(events, min_events),
        limit,
        F.desc("interactions"),
        *ACTOR_NAME_COLUMNS,
    )
    relation = labels.RELATION_SCALE("tone_moyen")
    top_tense_rank = F.min(
        F.when(relation == labels.TENSE_RELATION_LABEL, F.col("ranking"))
    ).over(Window.partitionBy())
    return ranked.select(
        "ranking",
        *ACTOR_NAME_COLUMNS,
        F.concat_ws("  >  ", *ACTOR_NAME_COLUMNS).alias("paire"),
        "interactions",
        "tone_moyen",
        "pct_conflit",
        relation.alias("nature"),
        F.col("ranking").eqNullSafe(top_tense_rank).alias("most_tense"),
    )


def foreign_countries(
    events: DataFrame, limit: int = 10, home: str = HOME_COUNTRY
) -> DataFrame:
    """Return the most frequent foreign actor countries. A country on both sides of an event counts twice."""
    mentions = events.select(
        F.explode(F.array("actor1countrycode", "actor2countrycode")).alias("pays")
    )
    counts = (
        mentions.filter(~F.col("pays").isin("", home))
        .groupBy("pays")
        .agg(F.count("*").alias("mentions"))
    )
    return top_n(counts, limit, F.desc("mentions"), "pays")


def actor_type_crosstab(
    events: DataFrame, codebook: Codebook = DEFAULT_CODEBOOK
) -> DataFrame:
    """Aggregate event count and mean tone per pair of actor type labels, falling back to the raw code if unmapped."""
    initiator_type, target_type = map(F.col, ACTOR_TYPE_COLUMNS)
    typed_events = events.filter((initiator_type != "") & (target_type != ""))
    for label_column, code_column in zip(("a1_label", "a2_label"), ACTOR_TYPE_COLUMNS):
        typed_events = with_label(
            typed_events,
            label_column,
            code_column,
            codebook.actor_types,
            F.col(code_column),
        )
    pairs = typed_events.groupBy("a1_label", "a2_label")
    return pairs.agg(
        F.count("*").alias("nb_events"), F.avg("avgtone").alias("tone_moyen")
    )


def top_actor_types(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent type codes across both actors, among events with both types and a tone."""
    type_codes = _filter_typed_with_tone(events).select(
        F.explode(F.array(*ACTOR_TYPE_COLUMNS)).alias("type_code")
    )
    counts = type_codes.groupBy("type_code").agg(F.count("*").alias("mentions"))
    return top_n(counts, limit, F.desc("mentions"), "type_code")


def frequent_type_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Filter to events with a non-null tone and both actor types in :func:`top_actor_types`."""
    top_types = top_actor_types(events, limit).agg(F.collect_list("type_code")).scalar()
    return _filter_typed_with_tone(events).filter(
        F.size(F.array_except(F.array(*ACTOR_TYPE_COLUMNS), top_types)) == 0
    )


def actor_type_tone_matrix(events: DataFrame, limit: int = 10) -> DataFrame:
    """Build a matrix of event count and mean tone between the most frequent actor types, including empty cells."""
    cells = (
        frequent_type_events(events, limit)
        .groupBy(*ACTOR_TYPE_COLUMNS)
        .agg(*_volume_and_tone("nb_events"))
    )
    return densify_matrix(cells, *ACTOR_TYPE_COLUMNS)


def actor_graph_edges(events: DataFrame, limit: int | None = 30) -> DataFrame:
    """Build undirected edges from the top ``limit`` directed pairs by weight, or from all if ``limit`` is None.

    If both directions are included, the edge takes the metrics of the lower-weight one; weights are not summed.
    """
    pairs = events.groupBy(*ACTOR_NAME_COLUMNS).agg(*_volume_and_tone("weight"))
    if limit is not None:
        pairs = pairs.orderBy(F.desc("weight"), *ACTOR_NAME_COLUMNS).limit(limit)
    min_weight_edge = F.max_by(
        F.struct("weight", "avg_tone"), F.struct(-F.col("weight"), "actor1name")
    ).alias("edge")
    edges = pairs.groupBy(
        F.least(*ACTOR_NAME_COLUMNS).alias("actor_a"),
        F.greatest(*ACTOR_NAME_COLUMNS).alias("actor_b"),
    ).agg(min_weight_edge)
    return edges.select("actor_a", "actor_b", "edge.*")


def actor_degree(edges: DataFrame) -> DataFrame:
    """Compute each actor's degree from undirected edges (``actor_a``, ``actor_b``). A self-loop counts twice."""
    endpoints = edges.select(F.explode(F.array("actor_a", "actor_b")).alias("actor"))
    return endpoints.groupBy("actor").agg(F.count("*").alias("degree"))


def _filter_typed_with_tone(events: DataFrame) -> DataFrame:
    has_initiator_type, has_target_type = map(F.isnotnull, ACTOR_TYPE_COLUMNS)
    return events.filter(has_initiator_type & has_target_type & F.isnotnull("avgtone"))


def _volume_and_tone(count_alias: str) -> list[Column]:
    return [F.count("*").alias(count_alias), F.avg("avgtone").alias("avg_tone")]
