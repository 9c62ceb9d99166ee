"""Reuse of fitted results between jobs.

Several reports read one fitted model: the cluster profile, centres,
assignments and cost all come from one k-means fit, and the test
predictions, metrics and tuning table from one cross-validated text model.
A job that fits writes its row-sized output to a table in the shared folder
and keeps the model-sized state here, keyed by the application, the input
files (path, size, modification time) and the job's parameters.  A later
report with the same key reads the written table instead of refitting; a
changed input file changes the key.

Models that other applications load (the tuned text model a scoring stream
uses) are also kept durably: ``durable_dir`` names a folder in the shared
folder fixed by the key; each build writes a new attempt inside it and
marks it complete last, and ``completed_attempt`` finds a finished one.
"""

from __future__ import annotations

import hashlib
import os
import threading
import uuid
from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_RESULTS: dict[Hashable, Any] = {}
_BUILDING: dict[Hashable, threading.Lock] = {}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, the same whatever the working directory of an absolute path."""
    p, fs = _hadoop_path(spark, path)
    return str(fs.makeQualified(p).toString())


def _file_stamp(spark: SparkSession, path: str) -> tuple:
    """(qualified path, digest of every file's name, size and time) of a file or folder."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return (path,)
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        status = found.next()
        files.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    return (qualified_path(spark, path), hashlib.sha1(repr(sorted(files)).encode()).hexdigest())


def input_key(spark: SparkSession, paths: list[str]) -> tuple:
    return tuple(_file_stamp(spark, p) for p in paths)


def durable_dir(spark: SparkSession, name: str, key: Hashable) -> str:
    """A folder in the shared folder fixed by ``key``: the same key, the same folder."""
    from sparkfold.session import shared_dir
    digest = hashlib.sha1(repr(key).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "models", f"{name}-{digest}")


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of the folders in ``folder``; none if it does not exist."""
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p) if st.isDirectory())


def completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first finished attempt below ``folder``, or None.

    Each build writes into a new ``attempt-*`` folder and marks it complete
    last, so an attempt a failed run left behind is never read and never
    needs deleting.
    """
    for name in subfolders(spark, folder):
        attempt = os.path.join(folder, name)
        p, fs = _hadoop_path(spark, os.path.join(attempt, "_COMPLETE"))
        if name.startswith("attempt-") and fs.exists(p):
            return attempt
    return None


def new_attempt(folder: str) -> str:
    return os.path.join(folder, f"attempt-{uuid.uuid4().hex[:12]}")


def mark_complete(spark: SparkSession, attempt: str) -> None:
    """Written last, so an attempt without it is unfinished and is passed over."""
    p, fs = _hadoop_path(spark, os.path.join(attempt, "_COMPLETE"))
    fs.create(p, False).close()


def fetch(spark: SparkSession, key: Hashable, build: Callable[[], Any]) -> Any:
    """Return the stored result for ``key`` in this application, building it once.

    Concurrent callers with the same key wait for the first build instead of
    fitting the same model twice.
    """
    full = (spark.sparkContext.applicationId, key)
    with _LOCK:
        if full in _RESULTS:
            return _RESULTS[full]
        building = _BUILDING.setdefault(full, threading.Lock())
    with building:
        with _LOCK:
            if full in _RESULTS:
                return _RESULTS[full]
        value = build()
        with _LOCK:
            _RESULTS[full] = value
            _BUILDING.pop(full, None)
        return value
