"""Test the corpus pipeline end to end on a synthetic corpus with a test case for each stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from pressgauge.llm.language import fit_language_model
from tests.llm.corpus import (
    collect_ordered_by_id,
    generate_text,
    table,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def write_tables(
    spark, directory, document_rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    docs = table(spark, DOCUMENTS_SCHEMA, document_rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    add_conflicting_columns(docs).write.parquet(str(directory / "documents.parquet"))
    table(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        str(directory / "benchmark.parquet")
    )
    return str(directory)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = random.Random(1)
    lang_source_pairs = zip(["aa", "bb"] * 30, [None, "web", "books"] * 20)
    rows = [
        (doc_id, generate_text(rng, 150, lang), lang, source)
        for doc_id, (lang, source) in enumerate(lang_source_pairs)
    ]
    benchmark_text = generate_text(rng, 20)
    long_text = generate_text(rng, 20_000)
    rows += [
        (100, None, "aa", "web"),
        (101, "", None, None),
        (102, "12 345", "aa", "web"),
    ]
    rows += [(103, rows[0][1].upper(), "aa", "web"), rows[1]]
    rows += [
        (104, f"{generate_text(rng, 30)} {benchmark_text}", "aa", "web"),
        (105, f"{long_text} {benchmark_text}!", "aa", "web"),
    ]
    rows += [(106, f"{generate_text(rng, 50)} nobody@mail.example", None, "web")]
    input_dir = write_tables(spark, tmp_path, rows, [(1, benchmark_text), (None, None)])
    output_dir = tmp_path / "output"

    mixed_df = corpus_pipeline.run(spark, input_dir, str(output_dir))

    *stage_dfs, _ = (
        spark.read.parquet(str(output_dir / name)) for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        stage_df.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        for stage_df in stage_dfs
    )
    ids = [
        sorted(row.doc_id for row in stage_df.select("doc_id").collect())
        for stage_df in stage_dfs
    ]
    assert ids[0] == [0, 1, *range(1, 60), 103, 104, 105, 106]
    assert ids[1:] == [
        [*range(60), 104, 105, 106],
        [*range(60), 105, 106],
        [*range(60), 105, 106],
    ]
    *unchanged, decontaminated, redacted = collect_ordered_by_id(stage_dfs[-1], "text")
    assert unchanged == [text for _, text, _, _ in rows[:60]]
    assert (
        decontaminated.startswith(long_text)
        and benchmark_text not in decontaminated
        and redacted.endswith(" <EMAIL>")
    )
    assert stage_dfs[-1].filter(F.col("n_chars") != F.length("text")).isEmpty()
    max_copy_by_source = mixed_df.groupBy("source").agg(F.max("copy")).collect()
    # The long document alone is nearly twice the web source's target size, so short web documents are upsampled instead.
    assert (
        dict(max_copy_by_source) == {"books": 2, None: 2, "web": 2}
        and mixed_df.filter("doc_id = 105").isEmpty()
    )
    assert mixed_df.dtypes[:-3] == stage_dfs[-1].dtypes and mixed_df.columns[-3:] == [
        "taken_for",
        "_copies",
        "copy",
    ]

    sampled_texts = collect_ordered_by_id(mixed_df, "text")
    upstream_files = set(output_dir.glob("[!s]*/*"))
    (output_dir / "source_mixing" / "_SUCCESS").unlink()
    assert (
        collect_ordered_by_id(
            corpus_pipeline.run(spark, input_dir, str(output_dir), resume=True), "text"
        )
        == sampled_texts
    )
    assert (
        set(output_dir.glob("[!s]*/*")) == upstream_files
        and (output_dir / "source_mixing" / "_SUCCESS").exists()
    )


def test_unlabelled_corpus_uses_provided_model_or_warns_and_keeps_all_languages(
    spark, caplog
):
    rng = random.Random(1)
    texts = [generate_text(rng, 50), "Это совсем другой язык.", "123", None]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
    )
    model = fit_language_model(
        table(spark, DOCUMENTS_SCHEMA, [(0, generate_text(rng, 900), "aa", None)])
    )
    assert (
        collect_ordered_by_id(
            corpus_pipeline.keep_known_languages(spark, docs, "", model), "text"
        )
        == texts[:1]
    )
    assert (
        collect_ordered_by_id(
            corpus_pipeline.keep_known_languages(spark, docs, ""), "text"
        )
        == texts[:2]
    )
    assert "all languages are kept" in caplog.text


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
