"""Session settings the jobs rely on."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session clock (day boundaries and years are read in
# UTC or in an explicit offset), adaptive execution with skew handling, JSON objects
# with repeated keys accepted the way common JSON parsers do (the last value wins), and
# batches for Python workers limited by size: captured pages are large, and a worker holds
# a batch several times over while it parses it.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(app_name: str = "forumflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **REQUIRED_CONF, **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs need on an existing session."""
    for key, value in REQUIRED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of an already running session stay as they are
            pass


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when none is set."""
    found = spark.sparkContext._jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; jobs that write tables or stream state can't run without one."""
    found = checkpoint_dir(spark)
    if found is None:
        raise RuntimeError("jobs that write need a shared folder: set spark.checkpoint.dir")
    return found


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write an intermediate that several branches of a job read, and read it back.

    The rows are computed once and written to the shared checkpoint folder as a parquet
    table: it survives the loss of executors, and the lineage ends at the table. Shuffle
    files are dropped as soon as it is written, as only the table is read from then on.
    """
    path = os.path.join(require_checkpoint_dir(df.sparkSession), "forumflow-stages", f"{name}-{uuid.uuid4().hex}")
    conf, clean_up = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(clean_up, "false")
    conf.set(clean_up, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(clean_up, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers (once per application).

    The package is zipped and added with ``addPyFile``; with a shared checkpoint folder
    the zip is placed there, so every executor can fetch it.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    shared = checkpoint_dir(spark)
    if shared is not None:
        target = os.path.join(shared, f"forumflow-pkg-{app}", "forumflow.zip")
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(target)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        stream = fs.create(path, True)
        stream.write(bytearray(buf.getvalue()))
        stream.close()
    else:
        target = os.path.join(tempfile.mkdtemp(prefix="forumflow-pkg-"), "forumflow.zip")
        with open(target, "wb") as fh:
            fh.write(buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _shipped.add(app)
