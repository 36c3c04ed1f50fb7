"""Where jobs write: a run folder under the cluster's shared checkpoint folder.

Jobs that must persist a table (or cut a long lineage) write below the folder
named by ``spark.checkpoint.dir``; the library never picks a machine-local
folder itself.  Each run gets its own sub-folder, so a job only ever replaces
files it created.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Folders that a task writes to at once; if there are more, it sorts the rest of its rows.
OPEN_FILES = 16


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder "
            "(set spark.checkpoint.dir on the session)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """Folder for one run of ``job``; pass ``run_id`` to write into an earlier run's folder."""
    return f"{checkpoint_root(spark)}/veil/{job}/{run_id or uuid.uuid4().hex}"


@contextmanager
def _open_files(spark: SparkSession):
    """Let a task write to several folders at once, instead of sorting all its rows by folder first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_and_reread(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet (replacing this path's earlier contents) and read it back.

    Later stages then start from the stored files instead of recomputing the
    lineage, which also makes them survive executor loss cheaply.  Folders are
    named by copies of the partition columns, as a folder name can't tell empty
    text from NULL; the files keep the columns themselves.
    """
    folders = {f"by_{c}": df[c] for c in partition_by or []}
    if folders:
        with _open_files(df.sparkSession):
            df.withColumns(folders).write.mode("overwrite").partitionBy(*folders).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
