"""Test that multi-step corpus operators return correct results when all executor state is lost between steps."""

from pyspark.sql import functions as F

from pressgauge.llm import mixing, simhash
from tests import test_executor_loss
from tests.llm.corpus import collect_ordered_by_id, create_documents_df, table

losing_executors = test_executor_loss.losing_executors


def test_near_duplicate_grouping_tolerates_executor_loss(spark):
    long_text = " ".join(map(str, range(3000)))
    docs = create_documents_df(
        spark, [long_text, "something else", f"{long_text} and more", "Something else"]
    )
    assert collect_ordered_by_id(
        simhash.find_near_duplicate_groups(docs), "component_id"
    ) == [0, 1, 0, 1]


def test_source_mixing_tolerates_executor_loss(spark):
    docs = create_documents_df(spark, ["word"] * 100)
    targets = table(spark, "source string, target double", [("web", 130.0)])
    assert (
        mixing.plan_mix(docs, targets, F.array(F.lit("web")), F.lit(1))
        .mix(docs)
        .count()
        == 130
    )
