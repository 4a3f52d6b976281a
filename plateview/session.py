"""Session-level helpers: the shared scratch folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows we broadcast to every executor. A dimension bigger
# than this is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and every intermediate table this library writes go
    under it, so they survive the loss of an executor. When the context has no
    checkpoint folder yet, the ``spark.checkpoint.dir`` setting is applied. A
    session in local mode with neither gets a fresh folder of its own; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "intermediate tables and checkpoints are written there"
            )
        configured = tempfile.mkdtemp(prefix="plateview-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/plateview-{name}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``limit`` rows.

    The count stops early: it reads at most ``limit + 1`` rows.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where null equals null, keeping one copy of each key.

    The right side's keys are renamed before the join, so the condition stays
    unambiguous even when both sides derive from the same table.
    """
    tmp = {k: f"_r_{k}" for k in keys}
    r = right.withColumnsRenamed(tmp)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(tmp[k]))
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*tmp.values())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def publish_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that appears complete or not at all; False if ``path`` exists already."""
    jvm = spark.sparkContext._jvm
    folder, name = path.rsplit("/", 1)
    files, unfinished = _file_system(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    out = files.create(unfinished, False)
    out.write(text.encode())
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    target = jvm.org.apache.hadoop.fs.Path(path)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            unfinished.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
        ).rename(unfinished, target, options)
        return True
    except Exception:
        if not files.exists(target):
            raise
        files.delete(unfinished, False)
        return False


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    files, place = _file_system(spark, path)
    files.delete(place, True)
