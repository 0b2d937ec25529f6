"""Session settings every job relies on."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs need for correct results, whatever the caller's defaults:
# UTC for every date and hour derived from an instant, and last-value-wins for
# repeated keys inside JSON payloads.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs' semantics depend on."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """Folder for job state and lineage-cutting tables.

    It lives under the cluster's shared checkpoint folder (``spark.checkpoint.dir``
    or the folder given to ``setCheckpointDir``), so that every executor and a
    restarted driver see the same files.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}"


def folder_tag(path: str) -> str:
    """A short stable tag for a data folder, so state kept for different folders never mixes."""
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a folder of its own. On a cluster the
    executors could not share such a folder, so there the setting is required.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="clickflow-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(current)
    return context.getCheckpointDir()
