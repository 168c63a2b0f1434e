"""Session creation and shared scratch folders."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# One BLAS thread per Python worker: executors already run one task per core.
for _var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
    os.environ.setdefault(_var, "1")


def get_session(master: str | None = None, app_name: str = "namewatch",
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one tuned for these jobs.

    AQE is on so that joins on hot keys (a popular name, a forwarding client)
    are split at run time, and small sides are broadcast only after their
    actual size is measured.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage.  Only when it is unset
    (a local session, as in tests) is a fresh local folder created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
        root = tempfile.mkdtemp(prefix="namewatch-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/namewatch/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Scoring and training run NumPy code of this package inside tasks.  When
    the package is not installed on the workers, it is zipped once per
    application and added with ``addPyFile``, which sends it to every
    executor.
    """
    sc = spark.sparkContext
    with _SHIPPING:
        if sc.applicationId in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="namewatch-pkg-")
        archive = shutil.make_archive(os.path.join(staging, "namewatch"), "zip",
                                      root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)
