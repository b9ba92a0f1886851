"""Table writers whose reruns replace earlier output or add nothing twice.

Nothing already stored is deleted: a rerun of a table writes a new version
folder next to the earlier ones, and readers take the newest version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.session import materialize


def write_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Write ``df`` as a new version of the Parquet table at ``path`` and
    return the version's folder; :func:`read_latest` reads the newest one,
    so a rerun replaces what readers see without deleting earlier files."""
    version = f"{path.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def folders_of(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    return [f.getPath().getName() for f in found if f.isDirectory() and f.getPath().getName().startswith(prefix)]


def latest_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest version of the table at ``path``."""
    names = [name for name in folders_of(spark, path, "version=") if table_exists(spark, f"{path}/{name}/_SUCCESS")]
    if not names:
        raise FileNotFoundError(f"no table version under {path}")
    return f"{path.rstrip('/')}/{max(names)}"


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path``."""
    return spark.read.parquet(latest_version(spark, path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(target).getLength()


def append_new_documents(docs: DataFrame, path: str, id_col: str = "doc_id", position: str = "src_offset") -> str:
    """Append documents whose id is not yet stored at ``path``.

    Ids are deterministic per source record, so replaying input finds its
    documents already stored and appends nothing. Of the stored documents, only
    those in the range of the new ones' ``position`` are read.
    """
    spark = docs.sparkSession
    new_docs = docs.dropDuplicates([id_col])
    if table_exists(spark, path):
        new_docs = materialize(new_docs)
        first, last = new_docs.agg(F.min(position), F.max(position)).first()
        stored = spark.read.parquet(path).where(F.col(position).between(first, last)).select(id_col)
        new_docs = new_docs.join(stored, id_col, "left_anti")
    new_docs.write.mode("append").parquet(path)
    return path


def write_days(df: DataFrame, path: str, spread: str, day: str = "day") -> str:
    """Write ``df`` divided by the date column ``day``. Readers see it in place of
    what was stored for these days before; other days stay as they are.

    A day's rows go to an eighth of the shuffle partitions, by a hash of the
    column ``spread``: few files a day, and no task that writes a whole day."""
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    return write_table(df.repartition(F.col(day), F.pmod(F.xxhash64(spread), F.lit(parts))), path, [day])


def read_days(spark: SparkSession, path: str, first: str | None = None, last: str | None = None,
              day: str = "day") -> DataFrame:
    """The table written by :func:`write_days`: for each day its newest version.
    Only the folders of the days from ``first`` to ``last`` (as text) are read."""
    newest = {}
    for version in sorted(folders_of(spark, path, "version=")):
        if table_exists(spark, f"{path}/{version}/_SUCCESS"):
            newest |= {name: f"{path}/{version}/{name}" for name in folders_of(spark, f"{path}/{version}", f"{day}=")}
    wanted = {name: folder for name, folder in newest.items()
              if (first or "") <= name.partition("=")[2] and (last is None or name.partition("=")[2] <= last)}
    if not newest:
        raise FileNotFoundError(f"no days under {path}")
    if not wanted:
        return read_days(spark, path).limit(0)
    return spark.read.option("basePath", path).parquet(*wanted.values()).drop("version")


def write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Write one micro-batch to its own folder, replacing an earlier attempt
    of the same batch, so a replayed batch is written once."""
    target = f"{path}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(target)
    return target


def latest_per_key(updates: DataFrame, keys, order: str = "batch_id") -> DataFrame:
    """Last update per key from a table of batch-numbered updates."""
    last = F.max_by(F.struct(*[c for c in updates.columns if c not in keys and c != order]),
                    F.col(order))
    cols = [c for c in updates.columns if c not in keys and c != order]
    return updates.groupBy(*keys).agg(last.alias("_last")).select(
        *keys, *[F.col("_last." + c).alias(c) for c in cols])
