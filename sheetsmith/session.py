"""Session helpers: where jobs put the tables they write.

Jobs that write tables take an explicit output folder.  When none is given they use a fresh folder under
the shared folder the cluster names in ``spark.checkpoint.dir``, so that every executor can read what
another one wrote.  The setting is read from the session and only filled in when it is unset on a
``local`` master, where a machine-local folder is the whole cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only for local masters."""
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions expose no SparkContext
            path = None
    if not path:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is unset; set it to a folder every executor can reach, "
                "or pass an explicit output folder"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sheetsmith-"))
        path = spark.sparkContext.getCheckpointDir()
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of job ``name``."""
    root = shared_dir(spark)
    path = f"{root}/sheetsmith/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path

