"""Session helpers: a local session for tests and tools, and lineage cutting.

Jobs never create their own session; callers pass one in.  The helpers here are
for command-line use and tests, and for the one place where lineage must be cut.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_saved: list[str] = []


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "buzzline", driver_memory: str = "8g") -> SparkSession:
    """Build (or reuse) a local session with adaptive execution on and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A local session runs on one machine, so a fresh folder of its own is shared
        # by every task; a cluster must name one.
        configured = tempfile.mkdtemp(prefix="buzzline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame over it.

    Used where later steps read the same rows twice and must see identical values
    (for example ids assigned per partition), so that a lost executor cannot make a
    recomputation disagree with what was already used.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and return a reader of it.

    For rows that several later steps read: each reads only the columns it needs, and
    a lost executor costs a reread, not a recomputation.  ``remove_saved_rows`` deletes
    the copies once no result needs them.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    _saved.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_so_far() -> int:
    """How many copies of ``save_rows`` this process still keeps."""
    return len(_saved)


def remove_saved_rows(spark: SparkSession, since: int = 0, but_last: bool = False) -> int:
    """Delete the copies that ``save_rows`` made in this process; returns how many.

    ``since`` spares as many of the oldest ones, and ``but_last`` the newest one."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    removed, newest = 0, _saved[-1:] if but_last and len(_saved) > since else []
    gone = _saved[since:len(_saved) - len(newest)]
    _saved[since:] = newest
    for name in gone:
        path = jvm.org.apache.hadoop.fs.Path(name)
        removed += bool(path.getFileSystem(conf).delete(path, True))
    return removed
