"""Where jobs keep intermediate tables: the session's checkpoint folder."""

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's).

    Jobs that cut lineage or need a scratch table write under it; it must be a
    folder every executor can reach, which is why it is never guessed here.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def use_checkpoint_root(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's checkpoint folder.

    ``checkpoint()`` uses the context's folder; when only the session setting
    names one, the context is pointed at it.  Nothing is guessed: with neither
    set this raises, like :func:`checkpoint_root`.
    """
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/logweave-{name}-{uuid.uuid4().hex[:12]}"
