"""Write a job's result tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from pressgauge.execution import run_concurrently
from pressgauge.sources.files import store_table


def publish(tables: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Overwrite ``output/<name>`` for all tables concurrently and return the stored tables by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(store_table, table, f"{output}/{name}")
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))
