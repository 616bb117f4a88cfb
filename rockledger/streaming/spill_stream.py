"""Continuous spill ingest: JSON report files arriving in a landing folder.

The stream explodes the arrived files and hashes their records; the hashes seen so far are
the stream's own state, so no micro-batch reads the stored table. Writes go to
table/batch=<id>, overwritten when a batch is replayed after a restart, so the checkpoint
plus idempotent batch folders give exactly-once results. Files that are not JSON arrays, and
elements that are no records, go to a rejects folder and never stop the stream.

The state holds one hash for each distinct record. For more than executors can hold in memory, set
spark.sql.streaming.stateStore.providerClass to the RocksDB provider before the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rockledger.sources import ingest

STORED_COLUMNS = ["record_hash", "payload", "source_file", "spill_no", "spill_date_raw", "company_raw"]
PROMOTED = {"spill_no": "spill_no", "spill_date_raw": "spill_date", "company_raw": "company"}


def arriving_records(files: DataFrame) -> DataFrame:
    """The records of some files (payload set) and what could not be read (reason set), each with a hash."""
    elements, rejects = ingest.explode_array(files)
    records = ingest.canonical_records(elements).select(
        "record_hash", "payload", F.col("file_name").alias("source_file"), "pos", F.lit(None).cast("string").alias("reason")
    )
    unread = rejects.unionByName(ingest.element_rejects(elements))
    place = F.sha2(F.concat_ws("\n", "file_name", F.coalesce(F.col("pos").cast("string"), F.lit("")), "reason"), 256)
    return records.unionByName(
        unread.select(place.alias("record_hash"), F.lit(None).cast("string").alias("payload"), F.col("file_name").alias("source_file"), "pos", "reason")
    )


def _batch_writer(table_path: str, rejects_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both writes below take the rows from one pass over the state
        promoted = [ingest.promoted_key(F.col("payload"), key).alias(name) for name, key in PROMOTED.items()]
        new = batch.filter("reason IS NULL").select("record_hash", "payload", "source_file", *promoted)
        new.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        unread = batch.filter("reason IS NOT NULL").select(F.col("source_file").alias("file_name"), "pos", "reason")
        unread.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
        batch.unpersist()

    return write


def start_spill_stream(spark: SparkSession, landing: str, table_path: str, rejects_path: str,
                       checkpoint: str, available_now: bool = True):
    """Start the stream; returns the StreamingQuery."""
    files = (
        spark.readStream.format("text").option("wholetext", "true").load(landing)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    )
    new = arriving_records(files).dropDuplicates(["record_hash"])
    writer = new.writeStream.foreachBatch(_batch_writer(table_path, rejects_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stored_spills(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*STORED_COLUMNS)
