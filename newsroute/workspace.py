"""Where jobs keep what they write: models, corpora, logs and checkpoints.

Everything goes under the folder named by ``spark.checkpoint.dir``, which on a
cluster is shared storage every executor can reach.  When the setting is
absent and Spark runs in local mode, a private folder is made once per
process; on a cluster an absent setting is an error, because a folder local to
one machine would be lost with it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints, without a trailing slash."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs"
            )
        base = _LOCAL_FALLBACK.get("root")
        if base is None:
            base = tempfile.mkdtemp(prefix="newsroute-")
            _LOCAL_FALLBACK["root"] = base
            spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/newsroute/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, asked of the file system that holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def leave_mark(spark: SparkSession, path: str) -> None:
    """Makes an empty file at ``path``."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the same run has written and no longer needs."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(found, True)


def version_of(spark: SparkSession, path: str) -> str:
    """Names the present content of a file or folder by its files' names, sizes and times."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(found)
    listed = sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return hashlib.sha256("\n".join([path, *listed]).encode()).hexdigest()[:16]


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def same_location(a: str, b: str) -> bool:
    """True when two paths name the same place (scheme and slashes ignored)."""

    def norm(p: str) -> str:
        if p.startswith("file:"):
            p = p[len("file:"):]
        return os.path.normpath(p.rstrip("/"))

    return norm(a) == norm(b)
