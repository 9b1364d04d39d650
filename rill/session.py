"""Session settings the jobs rely on, and the shared folder for their state.

Streaming jobs keep checkpoints, carry tables and output tables under the folder the
cluster names in ``spark.checkpoint.dir``. It must be a shared file system (HDFS, an
object store, NFS) so that a job survives the loss of any executor or of the driver's
machine. Only a local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    If it is unset and the session runs in local mode, a new folder is made and set
    (as tests do); on a cluster an unset value is an error, because a machine-local
    folder would not survive the loss of that machine.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running streaming jobs")
        value = tempfile.mkdtemp(prefix="rill-")
        try:
            spark.conf.set(CHECKPOINT_KEY, value)
        except Exception:
            # Core settings may be read-only at run time; the context keeps the folder.
            pass
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, as every job here assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under :func:`shared_dir` and read back.

    For results that several later steps read, and to cut long lineages: the files
    survive the loss of any executor. They stay until the folder is cleaned up, since the
    caller may read the result at any time.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Python data sources and pandas functions run in executor processes, which may not
    have the package installed. The package is zipped once per application on the driver;
    ``addPyFile`` then serves the zip to every executor, whatever file system the cluster
    shares.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="rill-py-")), "rill.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    # Planner processes of Python data sources start on the driver with the worker
    # environment; the zip on their PYTHONPATH lets them import the package too.
    env = spark.sparkContext.environment
    env["PYTHONPATH"] = os.pathsep.join(p for p in (target, env.get("PYTHONPATH", "")) if p)
    _SHIPPED.add(app)


def prepare_workers(spark: SparkSession, rows: int = 1000) -> None:
    """Ship the package, and hand Python at most ``rows`` rows at a time.

    For functions over whole texts: Spark's default of 10,000 rows per batch can be more
    than a worker's memory holds when some texts are long.
    """
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))
