"""Session helpers: shared output folders and shipping the package to Python workers."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[tuple[int, str]] = set()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local session without either gets a fresh folder of
    its own; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = opt.get() if opt.isDefined() else None
    if not d:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        d = tempfile.mkdtemp(prefix="recordflow-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint directory at the shared folder (if not set) and return it."""
    d = shared_dir(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(d)
    return d


# Storage layout of kept tables and stream checkpoints.  It is part of every
# job folder, so a release that changes how a job keeps its state starts
# afresh instead of resuming state written in another layout.
STORAGE_LAYOUT = 5


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job's outputs and stream checkpoints over one source folder.

    The source folder is hashed into the name so that runs over different
    inputs never share a checkpoint; the storage layout keeps state of
    incompatible releases apart.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/recordflow/layout{STORAGE_LAYOUT}/{job}/{tag}"


# Cap on the bytes of one Arrow batch sent to Python workers, unless the session sets its own.
PYTHON_BATCH_BYTES = 64 * 1024 * 1024


def ship_package(spark: SparkSession) -> None:
    """Make ``recordflow`` importable by Python workers (once per context).

    Jobs that hand whole files (pages, JSON bodies, CSV exports) to Python
    also need batches bounded by bytes, not only by rows: unless the session
    already sets ``spark.sql.execution.arrow.maxBytesPerBatch``, it is set to
    64 MiB here.

    Pandas UDFs in this package are pickled by reference, so executors must be
    able to import it.  The package is zipped in memory, written under the
    shared folder (named by the zip's content hash, so sessions never clash)
    and added with ``addPyFile``, which distributes it to every executor.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PYTHON_BATCH_BYTES))
    sc = spark.sparkContext
    key = (id(sc), sc.applicationId)
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in sorted(os.walk(pkg)):
            for f in sorted(files):
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    data = buf.getvalue()
    zpath = f"{shared_dir(spark)}/recordflow-pkg/{hashlib.sha1(data).hexdigest()[:16]}/recordflow.zip"
    p = spark._jvm.org.apache.hadoop.fs.Path(zpath)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        out = fs.create(p, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(zpath)
    _SHIPPED.add(key)
