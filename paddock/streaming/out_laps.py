"""Two streams that meet: pit stops and the laps after them.

Both arrive in one stream of records. Each batch is first stored as it came, which is all that
later batches need to know, and then joined: a stop is reported by the batch that completes it.
A plain stream-stream join can't take its place: a repeated record must count with its
earliest delivery, also when both come in one batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD = ["raceId", "driverId", "stop", "lap", "milliseconds", "file_date"]
ENTRY = ["raceId", "driverId"]


def _first(values: Column) -> Column:
    """The values of the record that arrived first; within a batch, of the earliest delivery."""
    return F.min_by(values, F.struct("batch_id", F.col("file_date").isNull(), "file_date"))


def completed_stops(records: DataFrame, batch_id: int) -> DataFrame:
    """The stops that met the lap after them in batch ``batch_id``, from all records up to it."""
    arrived = records.where(F.col("batch_id") <= batch_id)
    if batch_id > 0:
        # Only a driver's race with new records can have newly completed stops.
        new = records.where(F.col("batch_id") == batch_id).select(*ENTRY).distinct()
        arrived = arrived.alias("a").join(new.alias("n"), _same_entry("a", "n"), "left_semi")
    stops = (arrived.where("stop IS NOT NULL").groupBy(*ENTRY, "stop")
             .agg(_first(F.struct("lap", "milliseconds", "file_date", "batch_id")).alias("s")).where("s.lap IS NOT NULL"))
    laps = arrived.where("stop IS NULL AND lap IS NOT NULL")
    # The stops are the small side: hashing them spares sorting all laps.
    met = laps.alias("l").join(stops.hint("shuffle_hash").alias("p"),
                               _same_entry("l", "p") & (F.col("l.lap") == F.col("p.s.lap") + 1))
    pairs = met.groupBy("p.raceId", "p.driverId", "p.stop").agg(
        F.first("p.s").alias("s"), F.min_by(
            F.struct("l.milliseconds", "l.file_date", "l.batch_id"),
            F.struct("l.batch_id", F.col("l.file_date").isNull(), "l.file_date")).alias("o"))
    return pairs.where(F.greatest("s.batch_id", "o.batch_id") == batch_id).select(
        F.col("raceId").cast("long").alias("race_id"), F.col("driverId").cast("long").alias("driver_id"), "stop",
        F.col("s.lap").alias("lap"), F.col("s.milliseconds").alias("stop_ms"), F.col("o.milliseconds").alias("out_lap_ms"),
        F.greatest("s.file_date", "o.file_date").alias("complete_date"))


def _same_entry(left: str, right: str) -> Column:
    same = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in ENTRY]
    return same[0] & same[1]


def run_out_laps(stops: DataFrame, laps: DataFrame, sink: str, arrivals: str, checkpoint: str) -> None:
    """Process everything present. Each batch's records replace ``<arrivals>/batch_id=<n>`` and its matches
    ``<sink>/batch_id=<n>``, so a batch that runs again after a failure repeats no row."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{arrivals}/batch_id={batch_id}")
        records = batch.sparkSession.read.parquet(arrivals)
        completed_stops(records, batch_id).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    records = stops.where(F.col("stop").isNotNull()).select(*RECORD).unionByName(
        laps.withColumn("stop", F.lit(None).cast("string")).select(*RECORD))
    (records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
