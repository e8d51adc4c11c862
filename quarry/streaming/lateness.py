"""What a watermark does to a stream that arrives in numbered files.

Events are grouped by product and event-time window.  The watermark follows the
latest event by a fixed delay and moves after every file.  Events of windows
that it has passed are late and dropped; groups it passes are closed.

A micro-batch may hold any number of files: its figures are computed for all of
them together, and are those that single files would give.  The watermark and
the groups still open are handed from batch to batch as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.streaming.purchases import PURCHASE_SCHEMA, StreamSource, run_to_completion, stream_files

FILE_SCHEMA = T.StructType([T.StructField("file_no", T.LongType()), *PURCHASE_SCHEMA.fields])
FIGURES = ["file_no", "events_read", "events_late", "watermark_ms", "groups_closed", "groups_open"]
OPEN_GROUPS = "product string, end long"


def judge_files(events: DataFrame, held: DataFrame, watermark: int | None, size: int, delay: int) -> tuple[DataFrame, DataFrame]:
    """The figures of each file of ``events``, and the groups (product, end) open after the last one.

    ``held`` are the groups open before, ``watermark`` is the one reached before
    (None at the start).  Times are milliseconds.  The windows below hold one
    row per file of the batch and per event-time window, not one per event.
    """
    in_order = Window.orderBy("file_no")
    moved = F.max(F.col("latest") - delay).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    files = (events.groupBy("file_no").agg(F.count(F.lit(1)).alias("events_read"), F.max("timestamp").alias("latest"))
             .withColumn("watermark_ms", F.greatest(moved, F.lit(watermark).cast("long")))
             .withColumn("before", F.lag("watermark_ms", 1, watermark or 0).over(in_order)))
    timed = events.join(F.broadcast(files.select("file_no", "before")), "file_no").withColumn(
        "end", F.col("timestamp") - F.pmod("timestamp", F.lit(size)) + size)
    late = F.coalesce(F.col("end") <= F.col("before"), F.lit(False))
    late_rows = timed.where(late).groupBy("file_no").agg(F.count(F.lit(1)).alias("events_late"))

    arrived = timed.where(~late & F.col("end").isNotNull()).select("product", "end", "file_no", F.lit(False).alias("held"))
    groups = (arrived.unionByName(held.select("product", "end", F.lit(None).cast("long").alias("file_no"), F.lit(True).alias("held")))
              .groupBy("product", "end").agg(F.when(~F.max("held"), F.min("file_no")).alias("opened_by")))
    # A window closes with the first file whose watermark reaches its end.
    marks = files.select(F.col("watermark_ms").alias("at"), F.lit(1).alias("kind"), "file_no").unionByName(
        groups.select(F.col("end").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("file_no")).distinct())
    following = Window.orderBy("at", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ends = marks.withColumn("closed_by", F.min("file_no").over(following)).where("kind = 0").select(F.col("at").alias("end"), "closed_by")
    groups = groups.join(ends, "end")

    per_file = lambda column, name: groups.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("file_no")).agg(
        F.count(F.lit(1)).alias(name))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    figures = (files.join(late_rows, "file_no", "left").join(per_file("opened_by", "opened"), "file_no", "left")
               .join(per_file("closed_by", "closed"), "file_no", "left")
               .withColumn("groups_open", F.lit(held.count()) + F.sum(count("opened") - count("closed")).over(in_order)))
    return (figures.select("file_no", "events_read", count("events_late").alias("events_late"), "watermark_ms",
                           count("closed").alias("groups_closed"), "groups_open"),
            groups.where(F.col("closed_by").isNull()).select("product", "end"))


def late_data_by_file(spark: SparkSession, source: StreamSource, result_path: str, checkpoint: str,
                      size: int = 15_000, delay: int = 30_000) -> DataFrame:
    """Stream files of purchase events and keep what each one did to the windows.

    Files have to arrive in the order of their ``file_no``.  Returns per file:
    events_read, events_late (dropped), watermark_ms after it, groups_closed by
    it and groups_open afterwards.  Every batch writes its own folders, so one
    that is repeated after a failure replaces its figures, and a restarted
    stream goes on from the groups that were open.
    """
    figures = f"{result_path}/figures"

    def judge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        held, watermark = session.createDataFrame([], OPEN_GROUPS), None
        if batch_id:
            held = session.read.schema(OPEN_GROUPS).parquet(f"{result_path}/open/{batch_id - 1}")
            watermark = session.read.parquet(f"{figures}/batch_id={batch_id - 1}").agg(F.max("watermark_ms")).first()[0]
        of_files, still_open = judge_files(batch, held, watermark, size, delay)
        still_open.write.mode("overwrite").parquet(f"{result_path}/open/{batch_id}")
        of_files.write.mode("overwrite").parquet(f"{figures}/batch_id={batch_id}")

    events = stream_files(spark, source.path, FILE_SCHEMA, source.max_files_per_trigger, source.fmt)
    run_to_completion(events.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint))
    return spark.read.parquet(figures).select(*FIGURES)
