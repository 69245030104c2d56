"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) and a trie self-join.

Texts are read once and only ids and fingerprints are shuffled. Fingerprints are deduplicated before the self-join,
so a text with millions of copies does not skew it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pressgauge.functions.names import unique_column_name
from pressgauge.llm.columns import to_utf8_bytes
from pressgauge.llm.hamming import find_spanning_edges
from pressgauge.operators.joins import lookup_join
from pressgauge.operators.network import connected_components
from pressgauge.sources.scratch import materialize

# The largest batch whose per-bit counts cannot overflow a 16-bit counter.
SHINGLES_PER_BATCH = 2**16 - 1


@dataclass(frozen=True)
class SimHashSettings:
    """The shingle size in words, the maximum Hamming distance between near-duplicates, and the hash seed."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42


def compute_simhash(text: bytes, settings: SimHashSettings = SimHashSettings()) -> int:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates. ASCII letters are
    lowercased and words are joined by a single space. A text shorter than the shingle size is treated as one shingle,
    and a text with no words has fingerprint zero.
    """
    words, seed = text.lower().split(), settings.seed
    shingles = map(
        b" ".join,
        zip(
            *(
                words[offset:]
                for offset in range(min(settings.shingle_words, len(words)))
            )
        ),
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, seed) for shingle in shingles], dtype="<u8"
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return only ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id in the connected component. Texts are never truncated; null and empty texts
    have fingerprint zero and are matched like any other. Duplicate rows are preserved. A row with a null id can
    connect other rows but never supplies the component id, so a component with only null ids has a null id too.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), settings) for text in texts], pa.int64()
        )

    hashed_docs = materialize(
        docs.select("doc_id", simhash_udf(to_utf8_bytes("text")).alias("fingerprint")),
        "fingerprints",
    )
    vertices = hashed_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    vertices = materialize(vertices, "fingerprints")
    edges = materialize(
        find_spanning_edges(vertices, settings.max_distance).distinct(), "links"
    )

    # Most documents are singleton components and can be omitted from the lookup table that is joined back.
    labelled = vertices.join(
        connected_components(edges).toDF("fingerprint", "leader"), "fingerprint", "left"
    )
    duplicates = labelled.filter(F.col("leader").isNotNull() | (F.col("copies") > 1))
    duplicates = materialize(
        duplicates.withColumn("leader", F.coalesce("leader", "fingerprint")),
        "components",
    )
    component_ids = materialize(
        duplicates.groupBy("leader").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    components = materialize(
        lookup_join(duplicates, component_ids, ["leader"]).select(
            "fingerprint", "component_id"
        ),
        "components",
    )
    joined = lookup_join(hashed_docs, components, ["fingerprint"])
    return joined.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id are treated as one document, which is kept if that id is the smallest in any group. They are
    deduplicated to the first row, ordered by text and then by all columns. Rows with a null id cannot be joined back
    to their group, so they are all kept.
    """
    groups = find_near_duplicate_groups(docs, settings).filter(
        F.col("doc_id").isNotNull()
    )
    keep_col = unique_column_name(docs, "stays")
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id"))
    keep_flags = groups.groupBy("doc_id").agg(
        is_canonical.alias(keep_col), F.count("*").alias("n")
    )
    duplicate_flags = materialize(
        keep_flags.filter(~F.col(keep_col) | (F.col("n") > 1)).drop("n"), "duplicates"
    )

    flagged = lookup_join(docs, duplicate_flags, ["doc_id"])
    deduplicated = flagged.filter(F.col(keep_col).isNull()).drop(keep_col)
    if not duplicate_flags.filter(keep_col).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("text", F.to_json(F.struct("*")))
        )
        deduplicated = deduplicated.union(
            flagged.filter(keep_col)
            .withColumn(keep_col, row_number)
            .filter(F.col(keep_col) == 1)
            .drop(keep_col)
        )
    return deduplicated
