"""Reading input tables and placing job outputs.

Inputs are Parquet tables named ``<data_dir>/<name>.parquet``. Job outputs
(game, ply and prediction tables, model bundles, reports) go under a folder
the caller passes, or else under the shared checkpoint directory that the
session names, so that every executor can read them back.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder and the name pattern of a table's files, for reading it as a stream.

    A table is one file or a folder of part files.
    """
    root, table = data_dir.rstrip("/"), f"{name}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (f"{root}/{table}", "*") if fs.getFileStatus(path).isDirectory() else (root, table)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (a shared folder) "
            "or pass an explicit output folder"
        )
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, *key_parts: object, out_dir: str | None = None) -> str:
    """Folder for a job's outputs.

    With ``out_dir`` the caller decides. Otherwise the folder sits under the
    checkpoint root, inside a folder of this Spark application, and is
    derived from the job name and its inputs: within one application a
    rerun with the same inputs replaces its own earlier output, and no
    application ever overwrites what another one wrote.
    """
    if out_dir:
        return out_dir.rstrip("/")
    digest = hashlib.sha1("|".join(str(p) for p in key_parts).encode()).hexdigest()[:16]
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/knightwatch/{app}/{job}/{digest}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/knightwatch/scratch/{job}-{uuid.uuid4().hex}"


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A text that changes when the tables in ``data_dir`` do: each one's bytes, files and time of last change."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return "none"
    found = []
    for status in fs.listStatus(folder):
        held = fs.getContentSummary(status.getPath())
        found.append((status.getPath().getName(), held.getLength(), held.getFileCount(), status.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if the path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


_SHIPPED: set = set()


def ship_package(spark: SparkSession, folder: str) -> None:
    """Zip this package into ``folder`` and add it to every Python worker's path.

    Pandas UDFs and grouped-map functions run in Python workers that import
    this package by name; this is the in-session form of ``--py-files``. It
    runs once per Spark application.
    """
    import os
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(folder, "knightwatch"), "zip", root_dir=os.path.dirname(package),
        base_dir=os.path.basename(package),
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
