"""Session helpers: building a session and finding shared storage.

Jobs that write outputs or cut lineage need a folder every executor can reach.
That folder is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
without one gets a private temporary folder, which is safe because driver and
executors share one machine there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(master: str = "local[*]", app_name: str = "shelfscope",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. A local-mode session
    without the setting gets one temporary folder for its lifetime; any other
    session without it is an error, since a machine-local folder would lose data
    when an executor dies.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            # Spark appends a random sub-folder to the configured directory.
            root = current.get().rstrip("/").rsplit("/", 1)[0]
        elif sc.master.startswith("local"):
            key = id(sc)
            if key not in _LOCAL_FALLBACK:
                _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="shelfscope-")
            root = _LOCAL_FALLBACK[key]
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...) "
                "so checkpoints and outputs survive executor loss")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/outputs/{job}/{uuid.uuid4().hex}"


def checkpoint(df):
    """Cut lineage with a reliable checkpoint on shared storage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks (pandas UDFs, ``mapInPandas``).

    Zips the package once per SparkContext into the shared root and registers
    it with ``addPyFile``, so executors on any machine can import it.
    """
    import io
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.write(file, str(file.relative_to(package_dir.parent)))
    target = f"{shared_root(spark)}/packages/{package_dir.name}-{uuid.uuid4().hex}.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
