"""Session helpers: a local session for tests and benchmarks, and the shared
folder that jobs use for checkpoints, streaming state and saved outputs."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "sextant", scratch: str | None = None) -> SparkSession:
    """A local[cores] session configured like the cluster jobs expect.

    ``scratch`` (a fresh temporary folder when None, only sensible for local
    runs) holds the warehouse, and the checkpoints when the installation
    names no spark.checkpoint.dir of its own.
    """
    scratch = scratch or tempfile.mkdtemp(prefix="sextant-")
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getConf().get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir, shared by every executor.

    Jobs cut long lineage and keep their outputs and streaming state below it.
    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is a configuration error, because executor-
    local folders do not survive the loss of an executor.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="sextant-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def app_dir(spark: SparkSession) -> str:
    """Folder of this Spark application under the shared folder.  Outputs of
    one application never touch the files of another."""
    return f"{shared_dir(spark)}/sextant/{spark.sparkContext.applicationId}"


def job_dir(spark: SparkSession, job: str) -> str:
    """Output folder of one job within this application; reruns of the job
    write to the same place and replace what they wrote before."""
    return f"{app_dir(spark)}/out/{job}"


def database_dir(spark: SparkSession, db: str) -> str:
    """Location for the managed tables of database ``db`` created by this
    application (an existing database keeps its own location)."""
    return f"{app_dir(spark)}/warehouse/{db}.db"


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder under the shared folder that is new for every run, for
    streaming checkpoints and sinks that must start empty."""
    return f"{app_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this library to the Python workers of the application, once, for
    jobs whose tasks run its code.  Spark's driver serves the file itself."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    path = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="sextant-code-"), "sextant"),
        "zip",
        os.path.dirname(package),
        os.path.basename(package),
    )
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)
