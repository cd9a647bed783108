"""Where intermediate and saved tables go when a caller names no folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all machines must share.

    Only a session that runs on one machine may do without that setting; it
    gets a new temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if context.master != "local" and not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
            folder = tempfile.mkdtemp(prefix="reachlens-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()
