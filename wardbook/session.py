"""Session settings the register jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every register job needs, whatever the cluster:
# - UTC session time, so timestamps and dates read and print the same everywhere;
# - a repeated JSON key keeps its last value, as in JavaScript request bodies;
# - adaptive execution, so joins re-plan on measured sizes and split skewed keys.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Settings for sessions that don't choose their own:
# - adaptive execution joins small shuffle partitions up to this size. Register rows
#   are short and compress well, so Spark's 64 MB would unfold to more than 1 GB in
#   a task that sorts them.
USUAL_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in USUAL_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


# Settings fixed when a session starts: checkpoint files of intermediate
# results are removed once nothing refers to them any more.
STARTUP_CONF = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}


def build_session(master: str | None = None, app_name: str = "wardbook", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the register settings applied.

    ``conf`` entries are passed to the builder as given; dots in keys are kept.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_CONF, **REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder, creating a temporary one only for a local session.

    A cluster names its shared folder in spark.checkpoint.dir; a local run
    without one gets a fresh temporary folder. Elsewhere nothing is set.
    """
    found = checkpoint_dir(spark)
    if found is None and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardbook-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    return found


def cut_lineage(df):
    """Checkpoint ``df`` into the cluster's checkpoint folder when one is set.

    Without a configured folder the DataFrame is returned unchanged: the plan
    keeps its lineage, which is correct, only longer to recompute.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df
