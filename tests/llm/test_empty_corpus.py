"""Test that every built-in query returns an empty result for empty input tables."""

from functools import partial

import pyarrow.parquet as pq

from pressgauge.execution import run_concurrently
from pressgauge.llm import queries

QUERIES = (
    queries.main_texts,
    queries.quality_scores,
    queries.near_duplicates,
    queries.source_mix,
    queries.personal_data,
    queries.benchmark_overlaps,
    queries.document_languages,
    queries.document_likelihoods,
    queries.quality_verdicts,
    queries.document_tokens,
    queries.chat_transcripts,
)


def test_queries_return_no_rows_for_empty_tables(spark, data_dir, tmp_path):
    for table_name in ("documents", "labels", "benchmark", "pages", "conversations"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{table_name}.parquet")[:0],
            tmp_path / f"{table_name}.parquet",
        )

    def run_query(query) -> list:
        return query(spark, str(tmp_path)).collect()

    assert run_concurrently(
        spark, *(partial(run_query, query) for query in QUERIES)
    ) == [[]] * len(QUERIES)
