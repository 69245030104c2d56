"""``(spark, data_dir)`` entry points that run the corpus operators on full tables with default settings.

The data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). For model evaluation,
a deterministic fold of the IDs is excluded from training and flagged as ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.llm import (
    decontamination,
    extraction,
    language,
    likelihood,
    mixing,
    pii,
    simhash,
    tokens,
)
from pressgauge.llm.byte_pairs import BytePairTokenizer
from pressgauge.llm.columns import word_count
from pressgauge.llm.pii_candidates import PII_KINDS
from pressgauge.llm.quality_model import fit_rule_ensemble
from pressgauge.llm.quality_rules import learn_decision_list
from pressgauge.llm.statistics import COUNT_FIELDS
from pressgauge.llm.tool_calls import link_tool_calls
from pressgauge.operators.joins import lookup_join
from pressgauge.operators.ranking import with_group_positions
from pressgauge.queries.inputs import table_path
from pressgauge.sources import files
from pressgauge.sources.scratch import materialize

# Set low because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and predicted label, training on 80% of the IDs."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_rule_ensemble(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out, "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with its source's size and target."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = compute_source_targets(sizes)
    assignments = mixing.plan_mix(sizes, targets, F.array("source")).assign(sizes)
    join_key = F.to_json(F.array("source"))
    joined_df = lookup_join(
        assignments.withColumn("key", join_key),
        targets.withColumn("key", join_key).drop("source"),
        ["key"],
    )
    num_sampled_words = F.col("size") * F.col("copies")
    return joined_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        num_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts by kind and a digest of its high-confidence spans."""
    spans_df = pii.default_detector(spark).find(
        read_table(spark, data_dir, "documents")
    )
    strict_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(pii.format_spans(strict_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        pii.format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a count and digest of matched items, and a contamination flag."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its posterior probability, training on 75% of the IDs."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = language.fit_language_model(docs.filter(~held_out))
    return model.identify(docs).select("doc_id", held_out, "lang_pred", "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's subword-level and word-level log10 probabilities, training on 90% of the IDs."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 10)
    model = likelihood.fit_lattice_model(docs.filter(~held_out))
    train_tokens = F.lit(model.nb_tokens).cast("bigint").alias("train_tokens")
    score_cols = ("base_score", *likelihood.LATTICE_SCORE_FIELDS)
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, *score_cols
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply baseline thresholds, then learned rules, and return each document's counts, outcome and rejection reason."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_df = learn_decision_list(
        docs, read_table(spark, data_dir, "labels")
    ).judge(docs)
    count_cols = (f"statistics.{name}" for name in COUNT_FIELDS)
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token IDs and the decoded bytes."""
    tokenizer = BytePairTokenizer.read()
    encoded_df = tokens.encode(
        read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        "token_ids",
    )
    return (
        tokens.decode(encoded_df, tokenizer)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validated, canonical transcript per conversation. Without a ``tools`` table, all tools are unknown."""
    paths = [
        path for path in [table_path(data_dir, "tools")] if files.exists(spark, path)
    ]
    tools = spark.read.schema("name string, parameters string").parquet(*paths)
    return link_tool_calls(read_table(spark, data_dir, "conversations"), tools)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words, materialized to avoid recounting."""
    return materialize(
        docs.select(
            "doc_id", F.col("source").cast("string"), word_count("text").alias("size")
        ),
        "sizes",
    )


def compute_source_targets(sizes: DataFrame) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` using ``SOURCE_WEIGHTS``. A null source sorts last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    keyed_df = sources.withColumns(
        {
            "all": F.lit(0),
            "name": F.struct(F.isnull("source").alias("missing"), "source"),
        }
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("rows_before") % len(SOURCE_WEIGHTS)]
    weighted_df = with_group_positions(keyed_df, ["all"], "name").select(
        "source", "source_size", weight.alias("weight")
    )
    return mixing.with_capped_targets(materialize(weighted_df, "sources"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
