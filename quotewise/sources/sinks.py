"""Writing snapshot tables: appends and table swaps.

Folders are handled through Hadoop's FileSystem API, the same layer Spark
writes with, so the code works on HDFS, local disks and object stores that
Hadoop supports. Atomic steps rely on directory rename, which is atomic on
HDFS and local file systems; on object stores without atomic rename a
transactional table format should take this role.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from quotewise.functions.timeutil import utc_date


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename of a folder; creates ``dst``'s parent if needed."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created during the current run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint
    folder. A cluster names it in ``spark.checkpoint.dir``; a local session
    without one gets a fresh temporary folder, set as its checkpoint folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under :func:`work_root`."""
    return f"{work_root(spark).rstrip('/')}/quotewise-{name}-{uuid.uuid4().hex}"


def with_snapshot_date(df: DataFrame) -> DataFrame:
    """Add the partition column ``snapshot_date``, the UTC date of ``updated_at``."""
    if "snapshot_date" in df.columns:
        return df
    return df.withColumn("snapshot_date", utc_date("updated_at"))


def write_by_date(df: DataFrame, target: str, mode: str, partition_by: tuple[str, ...] = ("snapshot_date",), format: str = "parquet", **options) -> None:
    """Write snapshots in folders by UTC date, so that day filters prune whole folders.

    Rows are brought together by date first: a date gets a few large files, and a
    date with very many rows several writers.
    """
    dated = with_snapshot_date(df).hint("rebalance", *partition_by)
    dated.write.format(format).mode(mode).options(**options).partitionBy(*partition_by).save(target)


def append_snapshots(
    df: DataFrame, target: str, format: str = "parquet", partition_by: tuple[str, ...] = ("snapshot_date",), **options
) -> None:
    """Append a batch of snapshots, with no upsert or deduplication.

    File formats are stored by date (:func:`write_by_date`). Other formats (a
    connector, say) take ``options`` as given.
    """
    if format in ("parquet", "orc", "json", "csv", "avro"):
        write_by_date(df, target, "append", partition_by, format, **options)
    else:
        with_snapshot_date(df).write.format(format).mode("append").options(**options).save(target)


def recover_table(spark: SparkSession, target: str) -> bool:
    """Undo a swap interrupted between its two renames.

    If ``target`` is missing but retired versions of it exist beside it, the
    newest one is moved back, so a rerun continues from the last complete
    table instead of an empty one. Returns whether a version was restored.
    """
    if path_exists(spark, target):
        return False
    fs, p = _fs(spark, target)
    parent = p.getParent()
    if not fs.exists(parent):
        return False
    prefix = p.getName() + ".replaced-"
    retired = [st for st in fs.listStatus(parent) if st.isDirectory() and st.getPath().getName().startswith(prefix)]
    if not retired:
        return False
    newest = max(retired, key=lambda st: st.getModificationTime())
    return bool(fs.rename(newest.getPath(), p))


# Tables this process put in place during the current run: their versions
# are its own, so it may remove them once they are replaced again.
_PLACED_THIS_RUN: set[str] = set()


def swap_table(spark: SparkSession, new_version: str, target: str) -> str | None:
    """Put a fully written table in place of ``target`` by two renames.

    Readers see the old table or the new one, never a mix of their files (a
    reader listing in the instant between the renames finds no table and
    retries). An old version that this process itself put in place during
    this run is removed; any other old version is kept beside the table,
    under the returned name, for its owner to remove.
    """
    retired = f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex}"
    own = target in _PLACED_THIS_RUN
    if not rename(spark, target, retired):
        raise RuntimeError(f"could not move {target} aside")
    if not rename(spark, new_version, target):
        rename(spark, retired, target)
        raise RuntimeError(f"could not move {new_version} into place")
    _PLACED_THIS_RUN.add(target)
    if own:
        remove_own(spark, retired)
        return None
    return retired


def place_new_table(spark: SparkSession, new_version: str, target: str) -> None:
    """Move a fully written table to a path where no table exists yet."""
    if not rename(spark, new_version, target):
        raise RuntimeError(f"could not create {target}")
    _PLACED_THIS_RUN.add(target)
