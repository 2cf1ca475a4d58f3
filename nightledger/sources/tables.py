"""Readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from nightledger import storage
from nightledger.functions.text import quoted
from nightledger.schemas import TABLE_SCHEMAS, to_ddl


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    nulls = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    )
    return spark.range(0).select(*nulls).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's output table in ``schema`` column order. A missing table reads as empty.

    The explicit schema prevents type inference on partition values such as a city named ``007``.
    """
    if not storage.exists(spark, path):
        return empty_frame(spark, schema)
    df = spark.read.schema(schema).parquet(storage.escape_glob(path))
    return df.select(*map(quoted, _to_struct_type(schema).names))


def read_existing_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that must exist, inferring the schema from its files."""
    return spark.read.parquet(storage.escape_glob(path))


def read_input_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table that must exist, using the schema of the named input table."""
    schema = TABLE_SCHEMAS[name]
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(storage.escape_glob(path))
        .selectExpr(*schema)
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
