"""Where jobs keep checkpoints and written outputs.

Jobs that must write (packet tables, recordings, event logs, stream
checkpoints) write below the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting.  A local session that names none gets a
fresh folder of its own, created once per session; on a cluster, where executors
would not see such a folder, the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up once if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        key = id(spark.sparkContext)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="voxframe-")
        root = _LOCAL_ROOTS[key]
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/voxframe/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh run folder and read it back.

    Cuts the lineage, so later stages and retries after a lost executor start
    from the written table instead of recomputing the whole plan.
    """
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's checkpoint folder (eagerly) and continue from it.

    Used for the small per-connection and per-call tables that several
    branches of a job read: they are computed once, and a lost executor
    re-reads them instead of recomputing their lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def batch_bytes(spark: SparkSession, size: int) -> Iterator[None]:
    """Let jobs that run meanwhile hand about ``size`` bytes at once to Python, at most."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
