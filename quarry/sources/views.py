"""Catalog views over stored tables that follow each new version of a table.

A stored table is replaced by writing a new folder.  Its catalog view names
that folder and is pointed to the next one after every replacement, so views
built on it show the new rows and hold no copy of the data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.session import source_mark
from quarry.sources.tables import EXACT, restored

SOURCE_PROPERTY = "quarry.source"


def in_catalog(spark: SparkSession, name: str) -> str:
    """``name`` in the current database, so that no temporary view can take its place."""
    return f"`{spark.catalog.currentDatabase()}`.`{name}`"


def point_view(spark: SparkSession, table: str, folder: str, source: str) -> None:
    """Create or replace the view ``table`` over the rows stored in ``folder``, built from ``source``."""
    stored = spark.read.parquet(folder)
    columns = ", ".join(f"`{c}{EXACT}` AS `{c}`" if c + EXACT in stored.columns else f"`{c}`"
                        for c in restored(stored).columns)
    spark.sql(f"CREATE OR REPLACE VIEW {in_catalog(spark, table)} "
              f"TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{source_mark(spark, source)}') "
              f"AS SELECT {columns} FROM parquet.`{folder}`")


def follow_table(spark: SparkSession, table: str, folder: str, source: str) -> None:
    """Point the view ``table`` to its new ``folder``, if there is such a view of tables built from ``source``."""
    name = in_catalog(spark, table)
    if spark.catalog.tableExists(name):
        properties = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if properties.get(SOURCE_PROPERTY) == source_mark(spark, source):
            point_view(spark, table, folder, source)
