"""Session helpers: where jobs may write intermediate tables and checkpoints.

Jobs that cut lineage or keep streaming state write below the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session without it gets a fresh scratch folder of its
own, because a machine-local folder is meaningless on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"
# Folder made for each local application that names none.
_LOCAL_DIRS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one if unset.

    On a cluster the folder must be configured (``spark.checkpoint.dir``);
    on a local master an unset folder is replaced by a new temporary one,
    which is also registered as the SparkContext checkpoint folder.
    """
    configured = spark.conf.get(_CONF_KEY, None)
    if configured:
        if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; cluster jobs need a shared folder for "
            "checkpoints and intermediate tables")
    application = spark.sparkContext.applicationId
    if application not in _LOCAL_DIRS:
        _LOCAL_DIRS[application] = tempfile.mkdtemp(prefix="sparkfold-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[application])
    return _LOCAL_DIRS[application]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
