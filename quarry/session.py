"""Session-level helpers: where jobs may write, and how they load tables.

Jobs that persist tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and never replaced.  Only on a local master with
no such setting (tests, a laptop) is a fresh temporary folder created and
registered as the checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Fixed report instant used by the report jobs so that reruns give the
# same rows; library functions take it as a parameter.
REPORT_DATE = dt.date(2024, 5, 15)
REPORT_NOW = dt.datetime(2024, 5, 15, 0, 0, 0)

# Session setting that names the folder where jobs keep their tables.
WAREHOUSE_SETTING = "spark.quarry.warehouse"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    master is local, a new temporary folder is made and registered; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="quarry-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarry-runs/{job}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession) -> str | None:
    """The folder set as ``spark.quarry.warehouse``, or None."""
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    return root.rstrip("/") if root else None


def source_mark(spark: SparkSession, source: str) -> str:
    """A short name for the input folder ``source``, the same for every spelling of its path."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(source)
    full = path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return hashlib.sha256(full.encode()).hexdigest()[:16]


def new_version(spark: SparkSession, source: str) -> str:
    """A folder name for one version of a table built from ``source``; later versions sort last."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}-{source_mark(spark, source)}"


def table_path(spark: SparkSession, table: str, source: str) -> str:
    """Where a job writes ``table``: a new version in the warehouse, if one is set, else a new work folder.

    Readers of the version before are never disturbed, and nothing is deleted.
    """
    root = warehouse_root(spark)
    return f"{root}/{table}/{new_version(spark, source)}" if root else work_dir(spark, table)


def written_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The completely written table folders that match the glob ``pattern``, in order of their names."""
    sc = spark.sparkContext
    done = sc._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = done.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(f.getPath().getParent().toString() for f in found)


def latest_version(spark: SparkSession, table: str, source: str | None = None) -> str | None:
    """The newest completely written version of ``table`` in the warehouse, or None; with ``source``, of those built from it."""
    root = warehouse_root(spark)
    if not root:
        return None
    mark = f"-{source_mark(spark, source)}" if source else ""
    return max(written_folders(spark, f"{root}/{table}/*{mark}"), default=None)


def refreshed_folders(spark: SparkSession, root: str, table: str, source: str) -> list[str]:
    """The folders that hold ``table`` after the finished refreshes of ``source`` under ``root``.

    Every refresh adds to the silver tables and to the list of deliveries, and replaces the others.
    """
    versions = f"{root}/refreshes/*-{source_mark(spark, source)}"
    done = {folder.rsplit("/", 1)[0] for folder in written_folders(spark, f"{versions}/report")}
    parts = [folder for folder in written_folders(spark, f"{versions}/{table}") if folder.rsplit("/", 1)[0] in done]
    return parts if table.startswith(("silver", "deliveries")) else parts[-1:]


def newest_folders(spark: SparkSession, table: str, source: str) -> list[str]:
    """Where the warehouse holds ``table`` as built from ``source``: its newest version, or the last refresh if that is newer."""
    root = warehouse_root(spark)
    if not root:
        return []
    version, refreshed = latest_version(spark, table, source), refreshed_folders(spark, root, table, source)
    started = lambda folder, depth: folder.split("/")[-depth]
    if refreshed and (not version or started(refreshed[-1], 2) > started(version, 1)):
        return refreshed
    return [version] if version else []


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the table ``name`` stored under ``root`` (``<root>/<name>.<fmt>``)."""
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder (reliable checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cluster_settings(executors: int, cores_per_executor: int,
                     advisory_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings suited to these jobs on a large cluster.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones; the initial shuffle width is a
    few waves of the cluster's cores so that each partition fits in memory
    and adaptive execution has room to coalesce.
    """
    slots = executors * cores_per_executor
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_partition_bytes),
        "spark.sql.shuffle.partitions": str(3 * slots),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        # Sessions of a very active key shrink before they are shuffled to its task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
