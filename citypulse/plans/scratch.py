"""Where jobs put intermediate and written-back data.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor and the driver can reach it, and it survives the loss of any
one executor).  Only a local-mode session with no such setting gets a fresh
folder of its own, registered as its checkpoint folder; a cluster without the
setting is refused rather than given a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if unset."""
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a shared folder the whole cluster can reach"
        )
    folder = tempfile.mkdtemp(prefix="citypulse-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new name for the folder of one run of a job, under the shared folder.

    The folder appears with the first write to it, in the file system that Spark uses.
    """
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Rows sent between tasks leave the disk as soon as the write or count that needed them ends.

    Otherwise Spark keeps them until the driver happens to collect garbage, which in a job of several
    large writes may be never.
    """
    before = spark.conf.get(CLEANUP_KEY, "false")
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_KEY, before)
