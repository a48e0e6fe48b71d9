"""Where jobs write their tables and cut lineage.

Jobs that store a result, and operators that must materialise an intermediate
(a sorted table before numbering its rows, for instance), write under the
shared folder the cluster names in ``spark.checkpoint.dir``. Each run takes a
fresh sub-folder, so nothing is overwritten or removed. A session without that
setting gets a private folder only when it runs in local mode; on a cluster the
setting is required, because a machine-local folder is not visible to the other
executors and is lost with its host.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session.

    It is ``spark.checkpoint.dir`` when the session names one, else the
    checkpoint folder already chosen on the SparkContext. A local session with
    neither gets a private folder; on a cluster that is an error.
    """
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getConf().get(_CONF, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{_CONF} is not set; jobs on a cluster need a shared folder for their outputs")
    root = tempfile.mkdtemp(prefix="keyflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder path no other run uses, under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    The checkpoint keeps the physical partitioning and the order inside each
    partition, and a lost executor re-reads it instead of recomputing the plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Reading the stored table back means later steps start from the written
    files, not from a recomputation of the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
