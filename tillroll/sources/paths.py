"""Hadoop file-system helpers used by the readers and the table writers.

All file operations go through the session's Hadoop configuration, so the
same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


_handles: dict[int, object] = {}


def _path_class(spark: SparkSession):
    """Hadoop's Path class, looked up once per JVM (each lookup is a round trip)."""
    key = id(spark.sparkContext._gateway)
    if key not in _handles:
        _handles[key] = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return _handles[key]


def _jvm_path(spark: SparkSession, path: str):
    return _path_class(spark)(path)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path``."""
    return _jvm_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included), as Spark lists it."""
    p = _jvm_path(spark, path)
    return str(p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(filesystem(spark, path).exists(_jvm_path(spark, path)))


def is_file(spark: SparkSession, path: str) -> bool:
    fs = filesystem(spark, path)
    p = _jvm_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs = filesystem(spark, path)
    p = _jvm_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_empty_dir(spark: SparkSession, path: str) -> bool:
    fs = filesystem(spark, path)
    return len(fs.listStatus(_jvm_path(spark, path))) == 0


def mkdirs(spark: SparkSession, path: str) -> None:
    filesystem(spark, path).mkdirs(_jvm_path(spark, path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory; raises if the file system refuses."""
    fs = filesystem(spark, source)
    parent = _jvm_path(spark, target).getParent()
    if parent is not None:
        fs.mkdirs(parent)
    if not fs.rename(_jvm_path(spark, source), _jvm_path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def move_files(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move many files into existing folders, several at a time: each move mostly waits for the file system."""
    if not moves:
        return
    fs = filesystem(spark, moves[0][0])
    path = _path_class(spark)

    def move(pair: tuple[str, str]) -> None:
        if not fs.rename(path(pair[0]), path(pair[1])):
            raise OSError(f"could not move {pair[0]} to {pair[1]}")

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(move, moves))


def delete(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    return bool(filesystem(spark, path).delete(_jvm_path(spark, path), recursive))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """``(qualified path, length, modification ms)`` of the files directly in a directory."""
    fs = filesystem(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [
        (str(s.getPath().toString()), int(s.getLen()), int(s.getModificationTime()))
        for s in fs.listStatus(p)
        if s.isFile()
    ]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Qualified paths of the directories directly in a directory."""
    fs = filesystem(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint directory.

    The cluster names it in ``spark.checkpoint.dir``; a session without one
    cannot run jobs that cut lineage or keep intermediate tables.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below :func:`work_root` for one job's intermediate tables."""
    import uuid

    return f"{work_root(spark).rstrip('/')}/tillroll/{label}-{uuid.uuid4().hex[:12]}"
