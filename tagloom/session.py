"""Session settings the jobs rely on, and the shared work folder.

All timestamps are UTC, and adaptive query execution re-plans joins and
shuffles at run time: it turns a join into a broadcast only after measuring
the small side, coalesces small shuffle partitions and splits skewed ones
(one tag or uploader can hold a large share of all rows).
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile
from threading import Lock
from urllib.parse import urlparse

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

# Settings applied by ``configure``. Each is a plain Spark SQL setting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows and bytes per Arrow batch sent to Python tasks: image files and
    # pages are large rows, so a batch is cut at 512 rows or 16 MiB, whichever
    # comes first, and stays small enough to hold in a worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    # Rows per column batch of the vectorized Parquet reader (4096 by
    # default). Stored image files and resized pixels are wide rows: 4096 of
    # them can pass the 2 GiB limit of one column vector. 256 rows hold about
    # 38 MiB of 224 x 224 pixels and stay under the limit for files up to
    # about 8 MiB, while narrow scans stay vectorized.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Resized pixels and tensors are far larger than the files they come from;
    # Spark's default (snappy) makes them a half and more larger than this.
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job expects to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and default outputs below it, so that a
    lost executor only costs a re-read, never a recomputation of the lineage.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a folder of its own is shared.
        root = tempfile.mkdtemp(prefix="tagloom-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder every executor can reach"
        )
    return root.rstrip("/")


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system holding ``uri`` and the path within it.

    Plain paths and ``file:`` URIs are local; other schemes (``hdfs://``,
    ``s3://``, ...) go to the matching Arrow file system.
    """
    parsed = urlparse(uri)
    if parsed.scheme == "file":
        return pafs.LocalFileSystem(), parsed.path
    if not parsed.scheme:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    return pafs.FileSystem.from_uri(uri)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that Spark reads it from."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Whether two paths, with or without a scheme, name the same place."""

    def full(path: str) -> str:
        location = spark._jvm.org.apache.hadoop.fs.Path(path)
        return location.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(location).toString()

    return full(one) == full(other)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/tagloom/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()
_shipping = Lock()


def _package_zip() -> bytes:
    """The package's Python sources as a zip archive, in a stable order."""
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, dirs, files in sorted(os.walk(package)):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    info = zipfile.ZipInfo(os.path.relpath(full, parent), date_time=(2020, 1, 1, 0, 0, 0))
                    with open(full, "rb") as source:
                        archive.writestr(info, source.read())
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by the Python tasks of every executor.

    Operators that run Python in tasks call this before building their plan.
    The sources go once per application, as a zip written to the shared
    checkpoint folder and added with ``SparkContext.addPyFile``; executors
    that have the package installed import the same code either way.
    """
    context = spark.sparkContext
    with _shipping:
        if context.applicationId in _SHIPPED:
            return
        data = _package_zip()
        root = checkpoint_root(spark)
        target = f"{root}/tagloom/package-{hashlib.md5(data).hexdigest()[:16]}.zip"
        fs, path = filesystem(target)
        fs.create_dir(os.path.dirname(path), recursive=True)
        with fs.open_output_stream(path) as stream:
            stream.write(data)
        context.addPyFile(target)
        _SHIPPED.add(context.applicationId)
