"""Session helpers.

Jobs never start a session themselves; they take one. ``local_session`` is for
tests, benchmarks and single-machine runs.  ``scratch_folder`` hands out a fresh
folder under the cluster's shared ``spark.checkpoint.dir`` for jobs that must
write intermediate or final tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "takt",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a temporary folder of its own; a
    cluster session raises, since its executors share no local folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs that write tables need a shared folder")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession, folder: str) -> str:
    """Make this package available to the session's Python workers.

    Needed where workers do not have the package installed.  The package is
    zipped into ``folder`` (a folder the caller owns) and added to the workers'
    path, and it is registered to be pickled by value, so functions and
    stateful processors sent to Python runners that do not load added files
    (such as the driver-side runner of ``transformWithStateInPandas``) carry
    their own code.
    """
    import os
    import sys
    import zipfile

    from pyspark import cloudpickle

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"takt-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(dirpath, name)
                    zf.write(path, os.path.relpath(path, root))
    spark.sparkContext.addPyFile(target)
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return target


def materialize(df, name: str = "intermediate"):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan: its
    Python passes and shuffles run once, the lineage is cut, and the table
    survives the loss of an executor.  (An RDD checkpoint would compute the
    plan twice unless cached.)
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
