"""Keyed tables kept by streams of delivery files, with an exactly-once, replay-safe sink.

The table itself is what a stream remembers. Each micro-batch's rows are written, one per
key, to ``<sink>/batch_id=<n>``, replacing that folder: a batch replayed after a failure
rewrites the same rows, and the checkpoint makes a restarted query resume after the last
committed batch. So nothing is held in memory between batches, however many keys there are.

Which row of a key counts depends on delivery dates, not on the order of arrival: a reader takes
each key's row of the latest or of the earliest delivery. For first arrivals a batch leaves out
the keys that earlier batches wrote, so the table is simply all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.ingest import DatasetSpec
from paddock.sources.readers import delivery_date_of_file, path_exists


def delivery_stream(spark: SparkSession, spec: DatasetSpec, root: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw rows from the delivery folders below ``root`` with their
    delivery date in ``file_date``. New files are picked up as they land."""
    reader = (spark.readStream.schema(spec.schema).option("recursiveFileLookup", True)
              .option("multiLine", spec.multi_line))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if spec.file_format == "csv":
        df = reader.option("header", spec.header).csv(root)
    else:
        df = reader.json(root)
    return df.withColumn("file_date", delivery_date_of_file())


def earlier_batches(spark: SparkSession, sink: str, batch_id: int) -> DataFrame | None:
    """What the batches before this one wrote to a sink; None if nothing is there."""
    if batch_id == 0 or not path_exists(spark, sink):
        return None
    return spark.read.parquet(sink).where(F.col("batch_id") < batch_id).drop("batch_id")


def run_keyed_rows(stream: DataFrame, keys: list[str], values: list[str], sink: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None, earliest: bool = False):
    """Start keeping the ``values`` of each key's latest (or ``earliest``) delivery; with ``available_now``
    it processes everything present and stops (returning when done), else it runs on ``processing_time``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        picked = _one_per_key(batch.select(*keys, *values, "file_date"), keys, earliest)
        picked.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def run_first_arrivals(stream: DataFrame, keys: list[str], values: list[str], sink: str, checkpoint: str):
    """Write each key once, in the batch that first brings it, with the ``values`` of its
    earliest delivery there; later copies write nothing. Processes everything present.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = _one_per_key(batch.select(*keys, *values, "file_date"), keys, earliest=True)
        written = earlier_batches(batch.sparkSession, sink, batch_id)
        if written is not None:
            same_key = [F.col(f"new.{k}").eqNullSafe(F.col(f"written.{k}")) for k in keys]
            new = new.alias("new").join(written.select(*keys).alias("written"), same_key, "left_anti")
        new.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _one_per_key(rows: DataFrame, keys: list[str], earliest: bool) -> DataFrame:
    """Each key's row from its latest or ``earliest`` delivery. Rows are dealt by the first key column,
    so that a roll-up by it needs no further shuffle."""
    order = F.col("file_date").asc_nulls_last() if earliest else F.col("file_date").desc_nulls_last()
    newest = Window.partitionBy(*keys).orderBy(order)
    return (rows.repartition(keys[0]).withColumn("_rn", F.row_number().over(newest))
            .where(F.col("_rn") == 1).drop("_rn"))


def keyed_state(spark: SparkSession, sink: str, keys: list[str], earliest: bool = False) -> DataFrame:
    """The current per-key rows: each key's row from its latest (or ``earliest``) delivery."""
    return _one_per_key(spark.read.parquet(sink).drop("batch_id"), keys, earliest)
