"""Five-stage pipeline that builds a training mix from raw documents, writing each stage's output before the next runs.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. The data directory contains ``documents.parquet`` and
``benchmark.parquet``. Every stage takes ``(spark, docs, sf_dir)`` and preserves all input columns, regardless of name.
The last stage adds ``copy``, ``copies`` and ``taken_for``, prefixed with an underscore on a name collision.
Texts are never truncated, and empty input produces empty output.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.functions.names import unique_column_name
from pressgauge.llm import decontamination, language, mixing, pii, queries, simhash
from pressgauge.llm.language import LanguageModel
from pressgauge.session import get_session
from pressgauge.sources import files, scratch

log = logging.getLogger(__name__)

MIXING_COLUMNS = ("taken_for", "copies", "copy")


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose language cannot be identified because the text is null, has no letters or is ambiguous.

    If no model is given, one is fitted on the ``lang`` column. If no document is labelled, a warning is logged and
    every text that contains a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    model = model or language.fit_language_model(docs)
    if not model.languages:
        log.warning(
            "no document names its language and no model was given, so all languages are kept"
        )
        return docs.filter(language.has_letter())
    return model.keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each group of near duplicates.

    Texts with no words form a single group. Exact duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest, at any position in the text.

    Null texts stay null, and duplicate rows get the same result.
    """
    decontaminated_df = decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )
    return _refresh_n_chars(decontaminated_df)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, card and phone numbers with placeholders. Preserves all rows, duplicates and nulls."""
    return _refresh_n_chars(pii.default_detector(spark).redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents according to the source weights, returning one row per ``copy``.

    Null is treated as a separate source. Rows with the same id and source are sampled together.
    """
    sizes = queries.compute_document_sizes(docs)
    plan = mixing.plan_mix(
        sizes, queries.compute_source_targets(sizes), F.array("source")
    )
    renames = {
        name.lower(): unique_column_name(docs, name.lower())
        for name in docs.columns
        if name.lower() in MIXING_COLUMNS
    }
    mixed_df = plan.mix(docs.withColumnsRenamed(renames))
    return mixed_df.toDF(
        *docs.columns,
        *(renames.get(name, name) for name in mixed_df.columns[len(docs.columns) :]),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    language_model: LanguageModel | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents`` and return the mix. Each stage writes under ``output`` or a scratch directory.

    An unlabelled corpus needs a fitted ``language_model`` for the first stage. With ``resume``, the stages that an
    interrupted run completed in the same output directory are read back instead of recomputed.
    """
    output = output or scratch.create_scratch_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in (
        dict(STAGES)
        | {"language_id": partial(keep_known_languages, model=language_model)}
    ).items():
        path = f"{output}/{name}"
        resume = resume and files.is_complete(spark, path)
        with scratch.temporary_tables():
            docs = (
                spark.read.parquet(path)
                if resume
                else files.store_table(stage(spark, docs, sf_dir), path)
            )
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run has stored",
    )
    arguments = parser.parse_args()
    mix = run(
        get_session(), arguments.data_dir, arguments.output, resume=arguments.resume
    )
    print(f"{mix.count()} documents in the mix")
