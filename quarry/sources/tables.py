"""Writing and re-reading tables, catalog registration and layout rewrites.

Tables are Parquet folders addressed by path (the format is a parameter).
A replaced table is written to the path it is given and read back with the
schema it was written with, so callers continue from the stored rows instead
of recomputing the plan; partition columns keep their declared types and the
original column order.

Rewrites never read and overwrite the same folder in one job: a rewrite
writes to a new destination, and the caller switches to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

EXACT = "_exact"


def text_partitions(df: DataFrame, partition_by: Sequence[str]) -> list[str]:
    return [c for c in partition_by if df.schema[c].dataType.typeName() == "string"]


def with_exact(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with a copy of each text column that names folders, as a folder can't tell an empty text from NULL."""
    return df.withColumns({c + EXACT: F.col(c) for c in text_partitions(df, partition_by)})


def restored(stored: DataFrame) -> DataFrame:
    """Stored rows with the copies made by ``with_exact`` in place of the folder names."""
    exact = {c.removesuffix(EXACT): F.col(c) for c in stored.columns if c.endswith(EXACT)}
    return stored.withColumns(exact).drop(*[c + EXACT for c in exact])


def read_stored(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """The rows of the table parts in ``folders``; partition columns come last."""
    return restored(spark.read.parquet(*folders))


def read_back(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> DataFrame:
    """Read a written table with the schema and column order of ``like``; ``partition_by`` as when it was written."""
    stored = spark.read.format(fmt).schema(with_exact(like, partition_by).schema).load(path)
    return restored(stored).select(*like.columns)


def write_counted(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> int:
    """Overwrite the table at ``path`` with ``df`` and return the number of rows
    written, counted during the write itself (an ``Observation``), not by a
    second pass over the data."""
    obs = Observation("rows_written")
    out = with_exact(df, partition_by)
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    # Counted after the exchange: what lies before it is dropped from the plan when no rows come.
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    rows = int(obs.get["rows"])
    if partition_by and not rows:  # no folders, no files: one empty file keeps the schema
        with_exact(df, partition_by).limit(0).write.mode("overwrite").format(fmt).save(path)
    return rows


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                  max_records_per_file: int | None = None, reread: bool = True) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows
    (or, with ``reread=False``, ``df`` itself: opening the stored table lists
    its files, which costs time when it has a folder per day).

    Partitioned writes are first rebalanced on the partition columns (an
    adaptive repartition that splits oversized partitions), so each partition
    value is written by few tasks instead of every task writing a small file
    for every value.
    """
    out = with_exact(df, partition_by)
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.save(path)
    return read_back(df.sparkSession, path, df, fmt, partition_by) if reread else df


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append the rows of ``df`` to the table at ``path``."""
    df.write.mode("append").format(fmt).save(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   comments: Mapping[str, str] | None = None, schema: DataFrame | None = None) -> None:
    """Register an external table over ``path`` in the session catalog.

    With ``schema`` the table is declared with its columns (and optional
    column comments) if it does not exist yet; otherwise it is created from
    the files already at ``path``.
    """
    if schema is not None:
        cols = []
        for field in schema.schema.fields:
            comment = (comments or {}).get(field.name)
            text = f"`{field.name}` {field.dataType.simpleString()}"
            if comment:
                text += " COMMENT '" + comment.replace("'", "\\'") + "'"
            cols.append(text)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING {fmt} LOCATION '{path}'")
    else:
        spark.catalog.createTable(name, path=path, source=fmt)


def write_csv(df: DataFrame, path: str, file_rows: int = 0) -> None:
    """Overwrite a CSV folder with a header line, in files of at most ``file_rows`` rows (0: no limit).

    Values are written exactly: surrounding spaces are kept, quotes are
    escaped by doubling, NULL is an empty field and the empty string is
    written quoted (``""``), so the two stay apart.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("maxRecordsPerFile", file_rows)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back with ``schema``, exactly."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("nullValue", "\u0000").csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite a JSON-lines folder."""
    df.write.mode("overwrite").json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet folder."""
    df.write.mode("overwrite").parquet(path)


def compact_table(df: DataFrame, dest: str, rows_per_file: int, order_by: Sequence[str] = (),
                  fmt: str = "parquet") -> DataFrame:
    """Rewrite ``df`` into files of at most ``rows_per_file`` rows at ``dest``.

    Rows are redistributed adaptively (``rebalance``, or a range repartition on
    ``order_by``), so adaptive execution sizes the writing tasks by bytes
    without a separate counting pass; ``maxRecordsPerFile`` enforces the row
    bound, so each task writes at most one partial file.  With ``order_by``
    each file covers a narrow range of those columns (useful min/max
    statistics for later filters).
    """
    if order_by:
        # The hash lets several tasks share one very common value.
        laid = df.repartitionByRange(*order_by, F.xxhash64(*df.columns)).sortWithinPartitions(*order_by)
    else:
        laid = df.hint("rebalance")
    laid.write.mode("overwrite").format(fmt).option("maxRecordsPerFile", int(rows_per_file)).save(dest)
    return read_back(df.sparkSession, dest, df, fmt)


def z_order_value(df: DataFrame, cols: Sequence[str], bits: int = 10) -> tuple[DataFrame, str]:
    """Add a Z-order (bit-interleaved) key over ``cols``.

    Each column is scaled to ``bits`` bits between its minimum and maximum
    (one aggregate pass, a single row to the driver) and the bits of all
    columns are interleaved with shifts and masks, all as JVM expressions.
    NULLs map to bucket 0.
    """
    bounds = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{i}") for i, c in enumerate(cols)],
                    *[F.max(F.col(c).cast("double")).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    top = (1 << bits) - 1
    buckets = []
    for i, c in enumerate(cols):
        lo, hi = bounds[f"lo_{i}"], bounds[f"hi_{i}"]
        if lo is None or hi is None or hi <= lo:
            buckets.append(F.lit(0).cast("long"))
            continue
        scaled = F.floor((F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo) * F.lit(top))
        buckets.append(F.coalesce(F.least(F.greatest(scaled, F.lit(0)), F.lit(top)), F.lit(0)).cast("long"))
    z = F.lit(0).cast("long")
    n = len(cols)
    for b in range(bits):
        for j, bucket in enumerate(buckets):
            bit = F.shiftright(bucket, b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * n + j))
    return df.withColumn("__zorder", z), "__zorder"


def cluster_table(df: DataFrame, cols: Sequence[str], dest: str, partition_by: Sequence[str] = (),
                  fmt: str = "parquet") -> DataFrame:
    """Rewrite ``df`` at ``dest`` so that rows near in ``cols`` share files.

    Rows are range-partitioned on (partition columns, Z-order key) and sorted
    within each task, so every file covers a compact box of the clustering
    columns.  Partition columns must not be clustering columns.
    """
    if set(cols) & set(partition_by):
        raise ValueError("clustering columns must not include partition columns")
    keyed, z = z_order_value(with_exact(df, partition_by), cols)
    keys = [*partition_by, z]
    laid = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(z)
    writer = laid.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(dest)
    return read_back(df.sparkSession, dest, df, fmt, partition_by)
