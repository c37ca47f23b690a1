"""Session helpers: a tuned session for local runs and the shared work folder.

Jobs that write (merges, streams, exports) put their output under the folder
the cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage; only a local-mode session without one gets a fresh temporary
folder, so library code never writes to a machine-local path on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


#: For sessions on one machine: few shuffle partitions, no web page, and memory for all of its tasks.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_settings(master: str | None, **conf: str) -> dict[str, str]:
    """The settings of a session; the caller's (``spark__sql__...`` for ``spark.sql...``) replace all others."""
    settings = {"spark.sql.session.timeZone": "UTC"}
    if master and master.startswith("local"):
        settings |= LOCAL_SETTINGS
    return settings | {key.replace("__", "."): str(value) for key, value in conf.items()}


def build_session(master: str | None = "local[*]", app: str = "presswork", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the reports assume.

    Pass ``master=None`` under ``spark-submit``: the cluster's master, shuffle
    partitions and memory are then left as they are, and only the session
    clock is set (UTC).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in session_settings(master, **conf).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new temporary folder as its
    checkpoint folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage so written tables survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="presswork-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a writing job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
