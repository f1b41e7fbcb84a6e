"""Reading sources and publishing tables.

Tables are published, never rewritten in place: each write goes to a fresh
version folder under the table's folder, named ``_tmp-<version>`` while Spark
writes it and renamed to ``v-<version>`` once the job has committed. Readers take
the newest ``v-`` folder, so a stopped job leaves no partial table and a rerun
replaces the earlier output by publishing a newer version next to it.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.sources.schema import EVENT_SCHEMA


def read_events(spark: SparkSession, path: str, schema: StructType = EVENT_SCHEMA,
                fmt: str = "parquet") -> DataFrame:
    """Scan a file or folder of events with the declared nested schema.

    ``fmt`` is ``parquet`` for a parsed feed or ``json`` for JSON lines; nested
    fields that a query does not touch are pruned at the scan.
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.parquet(path)


def read_tables(spark: SparkSession, *paths: str, schema: StructType | None = None) -> DataFrame:
    """Scan one or several Parquet folders as one table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def source_path(data_dir: str, name: str) -> str:
    """Path of a source table inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def _new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return its folder."""
    spark = df.sparkSession
    version = _new_version()
    tmp = os.path.join(table_dir, f"_tmp-{version}")
    final = os.path.join(table_dir, f"v-{version}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(tmp)
    fs, src, jvm = _fs(spark, tmp)
    if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(final)):
        raise OSError(f"could not publish {tmp} as {final}")
    return final


@contextmanager
def written_once(df: DataFrame, root: str) -> Iterator[DataFrame]:
    """``df`` as a table written under ``root`` for this run alone, and removed when the run is done with it.

    Several tables can be made from it without computing it again, and a lost executor's
    work starts from it.
    """
    spark = df.sparkSession
    folder = os.path.join(root, f"_run-{_new_version()}")
    df.write.mode("errorifexists").parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        fs, path, _ = _fs(spark, folder)
        fs.delete(path, True)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    fs, path, jvm = _fs(spark, old)
    target = jvm.org.apache.hadoop.fs.Path(new)
    fs.mkdirs(target.getParent())
    if not fs.rename(path, target):
        raise OSError(f"could not move {old} to {new}")


def switch_folder(df: DataFrame, folder: str, files: int = 1) -> None:
    """Make ``folder`` hold ``df`` in at most ``files`` data files and nothing else.

    The new files are complete before they take the folder's place. The folder they replace
    moves to ``_replaced`` beside it, from where the next run puts it back if this one stops
    in between. Nothing is deleted: how long replaced folders are kept is up to the storage.
    """
    spark = df.sparkSession
    root, name = os.path.split(folder.rstrip("/"))
    replaced = os.path.join(root, "_replaced")
    if not path_exists(spark, folder):
        older = sorted(n for n in list_names(spark, replaced) if n.startswith(f"{name}@"))
        if older:
            _rename(spark, os.path.join(replaced, older[-1]), folder)
    version = _new_version()
    fresh = os.path.join(root, f"_new-{name}@{version}")
    (df.repartition(files).write.mode("errorifexists")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(fresh))
    if path_exists(spark, folder):
        _rename(spark, folder, os.path.join(replaced, f"{name}@{version}"))
    _rename(spark, fresh, folder)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest published version of a table, or None."""
    fs, path, _ = _fs(spark, table_dir)
    if not fs.exists(path):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    versions = sorted(n for n in names if n.startswith("v-"))
    return os.path.join(table_dir, versions[-1]) if versions else None


def read_published(spark: SparkSession, table_dir: str,
                   schema: StructType | None = None) -> DataFrame:
    """Read the newest published version of a table."""
    folder = current_version(spark, table_dir)
    if folder is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return read_tables(spark, folder, schema=schema)


def qualified_path(spark: SparkSession, path: str) -> str:
    """The full address of a path, with its file system, whatever the working directory."""
    fs, jpath, _ = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def content_version(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files of a table; it changes when the table does."""
    fs, jpath, _ = _fs(spark, path)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.md5(repr(sorted(found)).encode("utf-8")).hexdigest()[:12]


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of all files directly inside a folder."""
    fs, path, _ = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isFile()]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a progress record); fails if it already exists."""
    fs, jpath, _ = _fs(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder, empty if it does not exist."""
    fs, path, _ = _fs(spark, folder)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)]
