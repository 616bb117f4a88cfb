"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


#: Codec of stored tables: content hashes take half the space that they take with Spark's default.
TABLE_CODEC = "zstd"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Runtime settings the warehouse relies on: AQE and UTC timestamps."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    When the session has none (a local test session), a fresh local folder is
    set as the checkpoint directory; on a cluster a missing setting is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Set on the session only: hand it to the context so that
        # DataFrame.checkpoint() writes there too.
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="rockledger-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing sub-folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def store_rows(rows: DataFrame) -> DataFrame:
    """Write the rows once under the checkpoint root and read them back.

    Unlike a checkpoint, the copy is compressed and readers take only the columns they use.
    """
    path = new_work_dir(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=TABLE_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
