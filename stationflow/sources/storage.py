"""Hadoop file system helpers and scratch storage in the shared checkpoint directory."""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_EPOCH = datetime(1970, 1, 1)

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class MissingInputError(FileNotFoundError):
    """Raised when a required directory, table or model does not exist."""


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return posixpath.join(folder, *names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise :class:`MissingInputError` naming ``what`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {what}: {path} does not exist")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(
    spark: SparkSession, folder: str, recursive: bool
) -> Iterator[tuple[str, datetime]]:
    """Yield each file's relative path and UTC modification time, even if it is hidden or empty."""
    fs, dir_path = _get_fs_and_path(spark, folder)
    pending_dirs = [("", dir_path)]
    while pending_dirs:
        prefix, dir_path = pending_dirs.pop()
        for status in fs.listStatus(dir_path):
            path = status.getPath()
            if status.isFile():
                modified_at = _EPOCH + timedelta(
                    milliseconds=status.getModificationTime()
                )
                yield prefix + path.getName(), modified_at
            elif recursive:
                pending_dirs.append((f"{prefix}{path.getName()}/", path))


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file to ``target``, which must not already exist, and return the target path."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        False,
        hadoop_conf,
    )
    return target


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


class Journal:
    """An append-only log stored as numbered JSON files. The latest entry is authoritative."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    @property
    def length(self) -> int:
        """The number of committed entries."""
        names = list_child_names(self._spark, self._folder)
        return max((int(name) for name in names if name.isdigit()), default=0)

    def read(self, entry_number: int):
        """Return the entry with the given 1-based number, or ``None`` for 0."""
        path = join(self._folder, str(entry_number))
        return json.loads(read_text(self._spark, path)) if entry_number else None

    def latest(self):
        """Return the latest entry, or ``None`` if the journal is empty."""
        return self.read(self.length)

    def append(self, entry, entry_number: int | None = None) -> None:
        """Append an entry. If ``entry_number`` is given, it must not already be in use."""
        path = join(self._folder, str(entry_number or self.length + 1))
        publish_note(self._spark, path, json.dumps(entry))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-machine session may leave that unset. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = f"file:{tempfile.mkdtemp(prefix='stationflow-')}"
        sc.setCheckpointDir(checkpoint_dir)
    return qualify_path(spark, checkpoint_dir)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory so MLlib can truncate lineage in iterative algorithms."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique subdirectory of the checkpoint directory, deleted on application exit."""
    path = join(get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a later join broadcasts the table only if it really is small.
    """
    return WorkingTable(df, label).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block on exit. Results must be written before then."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class WorkingTable:
    """Iteration state that is materialized after each step, keeping only the latest on disk.

    ``rows`` is bound to ``spark``, which defaults to the session of ``df``.
    """

    def __init__(
        self, df: DataFrame, label: str, spark: SparkSession | None = None
    ) -> None:
        self._spark = spark or df.sparkSession
        self._step = 0
        self._folder = create_scratch_dir(self._spark, label)
        if cleanup_stack := _scope.get():
            cleanup_stack.callback(self._remove)
        self.rows = self._store(df)

    def advance(self, df: DataFrame) -> None:
        """Replace ``rows`` with ``df``, invalidating DataFrames derived from the previous step."""
        self._step += 1
        self.rows = self._store(df)
        self._remove(f"step-{self._step - 1}")

    def _store(self, df: DataFrame) -> DataFrame:
        path = join(self._folder, f"step-{self._step}")
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def _remove(self, *names: str) -> None:
        """Recursively delete this table's scratch directory, or a path within it."""
        fs, hadoop_path = _get_fs_and_path(self._spark, join(self._folder, *names))
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
