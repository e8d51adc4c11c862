"""Land daily exports whose columns change over time in one table.

Every delivery is a folder of files with one set of columns; its name sorts by
date.  A load takes the folders that no load before it has taken.  It adds
columns that are new and leaves NULL what a delivery lacks, so older rows are
never written again.

A load writes its rows first and the list of its deliveries last.  Rows without
that list don't count, so a failed load leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import new_version, written_folders

CHANGES = "delivery string, appeared array<string>, missing array<string>"


def finished_loads(spark: SparkSession, table_path: str) -> list[str]:
    """The folders of all finished loads, oldest first."""
    return [folder.rsplit("/", 1)[0] for folder in written_folders(spark, f"{table_path}/*/deliveries")]


def deliveries(spark: SparkSession, exports: str) -> list[str]:
    """The delivery folders under ``exports``, in order of their names."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{exports}/*")
    found = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().toString() for f in found if f.isDirectory() and f.getPath().getName()[0] not in "._")


def read_evolving(spark: SparkSession, table_path: str) -> DataFrame:
    """All rows of the table, with every column that any load has had."""
    loads = finished_loads(spark, table_path)
    schema = spark.read.parquet(f"{loads[-1]}/rows").schema
    return spark.read.schema(schema).parquet(*[f"{load}/rows" for load in loads])


def merge_columns(known: T.StructType, delivered: T.StructType, delivery: str) -> tuple[T.StructType, tuple]:
    """The table's columns with those of a delivery, and the change as (delivery, appeared, missing)."""
    types = {f.name: f.dataType for f in known}
    for field in delivered:
        if types.get(field.name, field.dataType) != field.dataType:
            raise ValueError(f"{delivery}: column {field.name} is {field.dataType.simpleString()}, "
                             f"but the table has {types[field.name].simpleString()}")
    new = [f for f in delivered if f.name not in types]
    missing = [name for name in types if name not in delivered.names]
    return T.StructType([*known.fields, *new]), (delivery, [f.name for f in new], missing)


def load_exports(spark: SparkSession, exports: str, table_path: str, fmt: str = "parquet") -> DataFrame:
    """Append all deliveries under ``exports`` that the table doesn't have yet.

    Returns per delivery the columns that appeared with it and those of the
    table that it lacks.  Without new deliveries nothing is written.
    """
    loads = finished_loads(spark, table_path)
    known = spark.read.parquet(f"{loads[-1]}/rows").schema if loads else T.StructType([])
    taken = {r["delivery"] for r in spark.read.parquet(*[f"{load}/deliveries" for load in loads]).collect()} if loads else set()
    changes, alike = [], {}
    for delivery in deliveries(spark, exports):
        if delivery not in taken:
            delivered = spark.read.format(fmt).load(delivery).schema
            known, change = merge_columns(known, delivered, delivery)
            changes.append(change)
            alike.setdefault(delivered.json(), (delivered, []))[1].append(delivery)
    report = spark.createDataFrame(changes, CHANGES)
    if changes:
        rows = None
        for delivered, folders in alike.values():  # one scan per set of columns
            part = spark.read.format(fmt).schema(delivered).load(folders).select(
                *[F.col(f"`{f.name}`") if f.name in delivered.names else F.lit(None).cast(f.dataType).alias(f.name) for f in known])
            rows = part if rows is None else rows.unionByName(part)
        load = f"{table_path}/{new_version(spark, exports)}"
        rows.write.parquet(f"{load}/rows")
        report.coalesce(1).write.parquet(f"{load}/deliveries")
    return report
