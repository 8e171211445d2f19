"""Where jobs keep their outputs, checkpoints and resumable state.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; jobs never fall back to a machine-local folder there.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tabletrail import __version__

# Session setting whose value is part of every resumable-state key.
STATE_TAG = "spark.tabletrail.stateTag"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory). A
    local-mode session without one gets a new temporary folder, which also becomes
    its checkpoint directory; any other session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabletrail-"))
        root = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder path no earlier run has used, under the shared work root."""
    return f"{work_root(spark)}/tabletrail/{job}/{uuid.uuid4().hex}"


def stable_work_dir(spark: SparkSession, job: str, *key: str) -> str:
    """A folder path that is the same for every run with the same key.

    Used for state that must survive a stop, such as stream checkpoints and saved
    models: a rerun with the same inputs finds and resumes what an earlier run left.
    The library version is part of the key, so state written by another version
    (a stream with another plan, a model fitted another way) is never resumed.
    Setting ``spark.tabletrail.stateTag`` to a new value starts all such state afresh.
    """
    tag = spark.conf.get(STATE_TAG, "")
    digest = hashlib.sha1("\x1f".join((__version__, tag, *key)).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/tabletrail/{job}/{digest}"


def input_mark(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files under a path (a pattern is allowed).

    As part of a state key, it makes a saved model follow its input: changed files give a
    new mark, so the model is fitted again.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marks = []
    for root in fs.globStatus(hpath) or []:
        files = fs.listFiles(root.getPath(), True)
        while files.hasNext():
            f = files.next()
            marks.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return "\n".join(sorted(marks))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder, or an empty list if it is absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` in memory and on local disk while several passes read it, then
    release it. A lost executor's blocks are recomputed from lineage."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
