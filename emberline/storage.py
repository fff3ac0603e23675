"""Directories on the cluster's shared file system, accessed through Hadoop to support any URI."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.columns import quoted
from emberline.session import unsorted_writes

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A directory that may not exist yet. Handles only file metadata and small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._as_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted names of the entries visible to Spark readers."""
        path = self._as_path(self.path)
        if not self._fs.exists(path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size of an entry in bytes."""
        return self._fs.getContentSummary(self._as_path(self.child(name))).getLength()

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Atomically create the entry `name`, or do nothing if it already exists.

        `write_fn` writes to a hidden staging path, which is then renamed. Staging data left by
        a crash is invisible to readers.
        """
        if self.has(name):
            return
        staging_path = self.child(f"_draft-{uuid.uuid4().hex}")
        write_fn(staging_path)
        self.move_in(staging_path, name)
        self._made.add(name)

    def move_in(self, staging_path: str, name: str) -> None:
        """Rename a fully written staging path to the new entry `name`."""
        target = self.child(name)
        if self.has(name) or not self._fs.rename(
            self._as_path(staging_path), self._as_path(target)
        ):
            raise OSError(f"cannot publish {target}; is another job writing there?")

    def withdraw(self, name: str) -> None:
        """Delete an entry only if this instance created it."""
        if name in self._made:
            self._fs.delete(self._as_path(self.child(name)), True)
            self._made.remove(name)

    def write_note(self, name: str, text: str) -> None:
        """Atomically write a small text file, unless it already exists."""

        def write_text(path: str) -> None:
            stream = self._fs.create(self._as_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.publish(name, write_text)

    def read_note(self, name: str) -> str:
        stream = self._fs.open(self._as_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_scratch(self, label: str) -> str:
        """Create a subdirectory, deleted by `withdraw` or on application exit. Return its name."""
        name = f"{label}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._as_path(self.child(name)))
        self._fs.deleteOnExit(self._as_path(self.child(name)))
        self._made.add(name)
        return name


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="emberline-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    root = Folder(spark, get_shared_root(spark))
    return root.child(root.new_scratch(label))


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Like `create_work_folder`, but delete the directory when the context exits."""
    root = Folder(spark, get_shared_root(spark))
    name = root.new_scratch(label)
    try:
        yield root.child(name)
    finally:
        root.withdraw(name)


def store(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    with unsorted_writes(df.sparkSession):
        df.write.parquet(path, partitionBy=partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(quoted, df.columns))


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `df` for reuse, as a table that survives executor loss."""
    return store(
        df, f"{create_work_folder(df.sparkSession, 'interim')}/rows", partition_by
    )
