"""Queries on actors, actor pairs and the actor graph."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.operators import actors, network
from pressgauge.queries.inputs import read_dated_events, read_serving_events
from pressgauge.sources.codebook import StoredCodebook
from pressgauge.sources.schemas import EVENT_ID


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 actors that initiated the most events in the year."""
    return actors.top_actors(read_serving_events(spark, data_dir))


def actor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each initiator's event count, mean tone, conflict share and most common event type, target and location."""
    return actors.actor_profiles(
        read_serving_events(spark, data_dir, "event_root_label")
    )


def actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, mean tone and conflict share of each actor pair with at least five events."""
    return actors.actor_pairs(read_serving_events(spark, data_dir))


def top_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent actor pairs, classified as tense, neutral or cooperative."""
    return actors.top_relations(read_serving_events(spark, data_dir))


def foreign_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 foreign countries that appear most often in the year's events."""
    return actors.foreign_countries(read_serving_events(spark, data_dir))


def actor_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and mean tone for each pair of actor types."""
    return actors.actor_type_crosstab(
        read_serving_events(spark, data_dir), StoredCodebook(spark, data_dir)
    )


def top_actor_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent actor types, counting both initiators and targets."""
    return actors.top_actor_types(read_dated_events(spark, data_dir))


def frequent_type_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events between the 10 most frequent actor types, with their tone."""
    return actors.frequent_type_events(read_dated_events(spark, data_dir)).select(
        EVENT_ID, *actors.ACTOR_TYPE_COLUMNS, "avgtone"
    )


def actor_type_tone_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense matrix of mean tone between the 10 most frequent actor types, one row per cell."""
    return actors.actor_type_tone_matrix(read_dated_events(spark, data_dir))


def actor_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undirected edge list for the 30 most frequent actor pairs."""
    return actors.actor_graph_edges(read_dated_events(spark, data_dir))


def actor_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's degree in the graph of the 30 most frequent actor pairs."""
    return actors.actor_degree(actor_graph_edges(spark, data_dir))


def actor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the full actor graph."""
    return network.actor_components(read_dated_events(spark, data_dir))


def actor_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's influence score in the full graph, based on its incoming edges."""
    return network.actor_influence_rank(read_dated_events(spark, data_dir))
