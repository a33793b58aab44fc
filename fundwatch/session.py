"""Session settings and shared-folder helpers."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fundwatch job relies on: UTC for timestamp arithmetic and
# adaptive execution for runtime join choice, partition coalescing and skew
# splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

OUTPUT_ROOT_CONF = "fundwatch.output.root"
# Version of the on-disk layout of job outputs; a new layout never reads an older one's files.
OUTPUT_LAYOUT = "layout-2"


def build_session(master: str | None = None, app_name: str = "fundwatch",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    # Checkpoint files go once the frames that need them do.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended(spark)
    return spark


def apply_recommended(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``
    from the session configuration. On a cluster it raises when neither is
    set, since lineage cuts and intermediate tables must live on storage every
    executor can reach; a local session falls back to a new folder on its
    own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_checkpoint_dir(spark)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # A single-machine session: its own disk is the only storage its tasks share.
        configured = tempfile.mkdtemp(prefix="fundwatch-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs.

    ``fundwatch.output.root`` when set, else a ``fundwatch-output`` folder
    inside the shared checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = _configured_checkpoint_dir(spark) or checkpoint_dir(spark)
    return base.rstrip("/") + "/fundwatch-output"


def job_output(spark: SparkSession, job: str, source_root: str) -> str:
    """Output folder of one job over one input root.

    Keyed by a digest of the input root, so runs over different inputs never
    share or overwrite each other's tables.
    """
    digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{OUTPUT_LAYOUT}/{digest}"


def new_output(spark: SparkSession, job: str) -> str:
    """A folder that no run of ``job`` has used, for a run that names no lasting output."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
