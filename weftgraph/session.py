"""Where jobs keep what they write: a fresh folder under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a shared, reliable folder (HDFS, object store);
jobs write their tables, stream checkpoints and lineage cuts below it. Only a local session
without that setting gets a private temporary folder, set as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_intermediate: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a temporary folder only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="weftgraph-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def intermediate_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder like ``fresh_dir`` that ``remove_intermediates`` deletes."""
    _intermediate.append(fresh_dir(spark, purpose))
    return _intermediate[-1]


def remove_intermediates(spark: SparkSession) -> int:
    """Delete the intermediate tables that jobs of this process have written; returns their number.

    Results are read lazily from them, so call this only after the results have been used or stored.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _intermediate:
        path = jvm.org.apache.hadoop.fs.Path(_intermediate.pop())
        removed += path.getFileSystem(conf).delete(path, True)
    return removed


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint folder and continue from the copy.

    One job computes and stores the rows (``DataFrame.checkpoint`` would compute them twice:
    once to count, once to write); later steps, and retries after a lost executor, read the
    stored copy instead of recomputing its lineage.
    """
    path = intermediate_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table to its own folder below ``root`` and return the stored copies."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in tables}
