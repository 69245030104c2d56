"""Model persistence: a vocabulary table and a JSON manifest holding the remaining parameters."""

import json
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pressgauge.ml.encoding import VOCABULARY_SCHEMA, Vocabulary
from pressgauge.sources import files


def save_model(
    path: str,
    vocabulary: Vocabulary,
    parameters: dict,
    save_artifacts: Callable[[], None] | None = None,
) -> None:
    """Save the model to ``path``, overwriting any existing one.

    The manifest is cleared first and written last, so a partially overwritten model is never loaded.
    """
    spark = vocabulary.table.sparkSession
    _write_manifest(spark, path, {})
    files.write_table(vocabulary.table, f"{path}/vocabulary")
    if save_artifacts:
        save_artifacts()
    _write_manifest(
        spark, path, {"vocabulary_sizes": vocabulary.sizes, "parameters": parameters}
    )


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a completely saved model exists at ``path``."""
    return bool(_read_manifest(spark, path))


def load_model(spark: SparkSession, path: str) -> tuple[Vocabulary, dict]:
    """Load the vocabulary and parameters that :func:`save_model` wrote to ``path``."""
    manifest = _read_manifest(spark, path)
    if not manifest:
        raise FileNotFoundError(f"no complete model at {path}")
    table = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
    return Vocabulary(table, manifest["vocabulary_sizes"]), manifest["parameters"]


def _read_manifest(spark: SparkSession, path: str) -> dict:
    line = (
        spark.read.text(f"{path}/manifest").first()
        if files.exists(spark, f"{path}/manifest")
        else None
    )
    return json.loads(line.value) if line else {}


def _write_manifest(spark: SparkSession, path: str, content: dict) -> None:
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(content))).write.mode(
        "overwrite"
    ).text(f"{path}/manifest")
