"""Restartable raw ingest in batches, with exactly-once results.

Each batch of input is written to <table>/batch=<id> and then committed by
writing a marker under <table>_commits/batch=<id>. Readers only see committed
batches, so a job stopped between the two steps leaves nothing visible; a
rerun overwrites the uncommitted folder. Before writing, a batch drops every
hash already stored in committed batches, and a batch that is already
committed is skipped, so repeated or reordered batches never store a record
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rockledger.context import RunContext
from rockledger.session import TABLE_CODEC
from rockledger.sources import ingest
from rockledger.sources.sinks import path_exists

SOURCES = ("wells", "spills", "registry")


class BatchIngest:
    def __init__(self, spark: SparkSession, root: str, ctx: RunContext):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ctx = ctx

    def _table(self, source: str) -> str:
        return f"{self.root}/{source}"

    def _commits(self, source: str) -> str:
        return f"{self.root}/{source}_commits"

    def committed_batches(self, source: str) -> DataFrame:
        path = self._commits(source)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "batch string")
        return self.spark.read.parquet(path).select("batch").distinct()

    def is_committed(self, source: str, batch: str) -> bool:
        return self.committed_batches(source).filter(F.col("batch") == batch).limit(1).count() > 0

    def stored(self, source: str) -> DataFrame:
        """Rows of committed batches only."""
        path = self._table(source)
        if not path_exists(self.spark, path):
            return None
        data = self.spark.read.parquet(path)
        # One row per committed batch; Spark broadcasts it while it stays
        # below the size threshold.
        return data.join(self.committed_batches(source), "batch", "left_semi")

    def _raw(self, source: str, inputs: DataFrame) -> DataFrame:
        if source == "wells":
            raw = ingest.ingest_licence_files(inputs, self.ctx)[0]
        elif source == "spills":
            raw = ingest.ingest_spill_files(inputs, self.ctx)[0]
        else:
            raw = ingest.ingest_registry_rows(inputs, self.ctx)
        return raw.select("record_hash", "payload", "source_file", "batch_id", "ingested_at", "pipeline_version")

    def write_batch(self, source: str, batch: str, inputs: DataFrame) -> None:
        """Write a batch's new records (not yet visible until committed)."""
        new = self._raw(source, inputs)
        stored = self.stored(source)
        if stored is not None:
            # As bytes, a hash takes half the space of its text when rows move between tasks.
            held = stored.select(F.unhex("record_hash").alias("held"))
            new = new.join(held, F.unhex("record_hash") == F.col("held"), "left_anti")
        new.write.mode("overwrite").parquet(f"{self._table(source)}/batch={batch}", compression=TABLE_CODEC)

    def commit_batch(self, source: str, batch: str) -> None:
        marker = self.spark.createDataFrame([(batch,)], "batch_id string").withColumn(
            "committed_at", F.lit(self.ctx.run_ts_naive_utc).cast("timestamp")
        )
        marker.write.mode("overwrite").parquet(f"{self._commits(source)}/batch={batch}")

    def run_batch(self, source: str, batch: str, inputs: DataFrame) -> bool:
        """Ingest one batch unless it is already committed; True if it ran."""
        if self.is_committed(source, batch):
            return False
        self.write_batch(source, batch, inputs)
        self.commit_batch(source, batch)
        return True

    def copies(self) -> DataFrame:
        """(source, record_hash, copies) over everything stored and committed."""
        out = None
        for s in SOURCES:
            st = self.stored(s)
            if st is None:
                continue
            part = st.groupBy(F.unhex("record_hash").alias("hash")).agg(F.count(F.lit(1)).alias("copies")).select(
                F.lit(s).alias("source"), F.lower(F.hex("hash")).alias("record_hash"), "copies"
            )
            out = part if out is None else out.unionByName(part)
        return out
