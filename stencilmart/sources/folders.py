"""Utilities for folders and small files on any Hadoop-compatible file system.

Nothing is overwritten in place. Replacement output is written as a new *version* alongside the
previous one. Only :class:`ScratchFolder` deletes data, and only its own uniquely named folder.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stencilmart.session import session_option

_PUBLISHED = "_PUBLISHED"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths differently."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path to its physical location through any mount table."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern, sorted by name."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 control file, such as a script or a parameter file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


@cache
def _local_scratch_folder() -> str:
    folder = tempfile.mkdtemp(prefix="stencilmart-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, the folder for intermediate data shared by all executors.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_folder()


class ScratchFolder:
    """A folder with a unique random name, located in the shared folder by default.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(
        self, spark: SparkSession, label: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        self.name = f"{label}_{uuid.uuid4().hex[:16]}"
        self.path = f"{parent or get_shared_folder(spark)}/{self.name}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet in this folder so that it survives executor loss.

        The upstream shuffle files are no longer needed, so Spark cleans them up immediately. The
        data is deleted with the folder, or at the latest when the application exits.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        with session_option(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
            df.write.parquet(path)
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_narrow(self, df: DataFrame) -> DataFrame:
        """Like :meth:`store`, but write narrow rows to few files without preserving row order.

        AQE handles this when partition coalescing is enabled. Otherwise each shuffle partition
        would produce a small file, so the data is repartitioned before writing.
        """
        if self._spark.conf.get(_COALESCE_PARTITIONS_KEY) == "false":
            df = df.repartition(self._spark.sparkContext.defaultParallelism)
        return self.store(df)

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()


@contextmanager
def publish_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for a new version that supersedes all versions published in ``folder``.

    Readers switch to it only when the block exits without an error, so a failed write leaves
    the previous version in use.
    """
    existing_versions = glob(spark, folder, "edition-*")
    version_no = (
        int(existing_versions[-1].rsplit("/edition-", 1)[1].split("_")[0]) + 1
        if existing_versions
        else 1
    )
    version_folder = ScratchFolder(spark, f"edition-{version_no:08d}", folder)
    yield version_folder.path
    write_text(spark, f"{version_folder.path}/{_PUBLISHED}", "")


def latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version, or ``folder`` if it is unversioned."""
    marker_paths = glob(spark, folder, f"edition-*/{_PUBLISHED}")
    if marker_paths:
        return marker_paths[-1].removesuffix(f"/{_PUBLISHED}")
    if glob(spark, folder, "edition-*"):
        raise FileNotFoundError(f"no edition in {folder} was finished")
    return folder
