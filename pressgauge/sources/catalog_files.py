"""List a catalog table's data files, or read them with a different schema.

Spark discovers a table's files with one catalog request for all partitions, then lists their directories in parallel.
The reader API cannot reuse that file index, so this module rebuilds the table's relation. It is the only module that
depends on Spark's internal representation of relations. Partition pruning still applies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The schema of Spark's binary file source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_files(spark: SparkSession, table: str) -> DataFrame:
    """Return each data file's ``path``, ``length`` and partition values, regardless of location. No file is opened."""
    binary_format = (
        spark._jvm.org.apache.spark.sql.execution.datasources.binaryfile.BinaryFileFormat()
    )
    return _rebuild_relation(
        spark, table, StructType.fromDDL(BINARY_FILE_SCHEMA), binary_format
    ).drop("content")


def read_with_schema(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read the table's files with ``schema`` instead of the catalog schema, keeping the partition columns."""
    return _rebuild_relation(spark, table, schema)


def _rebuild_relation(
    spark: SparkSession, table: str, schema: StructType, file_format=None
) -> DataFrame:
    jvm_session = spark._jsparkSession
    scan = spark.table(table)._jdf.queryExecution().analyzed().collectLeaves().head()
    if (
        scan.nodeName() != "LogicalRelation"
        or scan.relation().getClass().getSimpleName() != "HadoopFsRelation"
    ):
        raise ValueError(f"{table} is not a table of files that Spark reads itself")
    source_relation = scan.relation()
    no_bucket_spec = spark._jvm.scala.Option.empty()
    relation_args = (
        source_relation.location(),
        source_relation.partitionSchema(),
        jvm_session.parseDataType(schema.json()),
        no_bucket_spec,
    )
    relation = source_relation.copy(
        *relation_args,
        file_format or source_relation.fileFormat(),
        source_relation.options(),
        jvm_session,
    )
    return DataFrame(jvm_session.baseRelationToDataFrame(relation), spark)
