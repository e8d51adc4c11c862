"""Reading and writing tables, views and catalog objects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Sequence, schema) -> DataFrame:
    """A table from literal rows with a schema (or column names); for small lookups."""
    return spark.createDataFrame(list(rows), schema)


def from_range(spark: SparkSession, start: int, end: int, partitions: int | None = None,
               inclusive: bool = False) -> DataFrame:
    """Integers ``start`` .. ``end`` (end excluded unless ``inclusive``) in a column ``id``."""
    return spark.range(start, end + 1 if inclusive else end, 1, partitions)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a column ``value``."""
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV with a header; all columns text unless ``schema`` is given."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    return reader.schema(schema).csv(path) if schema is not None else reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred types (one extra pass over the data)."""
    return spark.read.csv(path, header=True, inferSchema=True, quote='"', escape='"')


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines, with ``schema`` or an inferred one."""
    return spark.read.schema(schema).json(path) if schema is not None else spark.read.json(path)


def read_table(spark: SparkSession, name: str | None = None, path: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Scan by path when given, otherwise by catalog name."""
    if path:
        return spark.read.format(fmt).load(path)
    return spark.read.table(name)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Overwrite a table partitioned by ``by``; rows are rebalanced on those columns first."""
    df.hint("rebalance", *by).write.mode("overwrite").format(fmt).partitionBy(*by).save(path)


def overwrite_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> None:
    """Replace a catalog table's rows and schema, stored at ``path``."""
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)


def insert_rows(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table by column position."""
    df.write.insertInto(name)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database with an explicit location if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def create_tables(spark: SparkSession, specs: Mapping[str, str]) -> list[str]:
    """Drop and create tables from ``name -> CREATE TABLE statement``; returns the names."""
    for name, ddl in specs.items():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(ddl)
    return list(specs)


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` over the frames registered as temporary views, then drop the views.

    The result is materialised by its own plan; the views only exist while
    the query is analysed.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    try:
        result = spark.sql(query)
        return result.select("*")
    finally:
        for name in frames:
            spark.catalog.dropTempView(name)


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """A view that follows its base tables (session scope)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
