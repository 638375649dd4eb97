"""Session helpers: settings the library relies on and where it writes."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import SparkSession

# Most parts that whole documents are shuffled into.  With more, each task first sorts in
# memory all that it sends (see spark.shuffle.sort.bypassMergeThreshold).
MAX_DOCUMENT_PARTS = 200
# Parts to shuffle into for each part that the documents are read in.
PARTS_PER_INPUT_PART = 8


def build_session(master: str = "local[*]", app_name: str = "tidewater",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session configured the way the library expects.

    UTC session time, adaptive execution (runtime broadcast decisions based on
    measured sizes, partition coalescing and skew-join splitting) and no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; render and truncate them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from the session (``spark.checkpoint.dir``).  Only a local-mode
    session without one gets a fresh temporary folder; on a cluster an unset
    folder is an error, never a machine-local fallback.
    """
    ensure_checkpoint_dir(spark)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure checkpoints have a folder (see :func:`shared_root`)."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    import tempfile

    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-checkpoint-"))


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tidewater/{purpose}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def lenient_sql(spark: SparkSession):
    """Analyze user SQL with non-ANSI semantics: bad casts give null, not failures.

    Domain definitions are written for that dialect (a malformed date in one row
    must not fail a whole table).  Expressions capture the mode when analyzed,
    so frames built inside keep it after the block ends.
    """
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


@contextlib.contextmanager
def document_parts(frame):
    """Shuffle into parts that suit the documents of ``frame`` while the block runs.

    Their number grows with the input, so a task does not have to hold more
    documents when a batch is larger.
    """
    conf = frame.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    wanted = max(int(previous), PARTS_PER_INPUT_PART * frame.rdd.getNumPartitions())
    conf.set("spark.sql.shuffle.partitions", str(min(wanted, MAX_DOCUMENT_PARTS)))
    try:
        yield
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Executors then run them without having this package installed; only the
    functions a task uses are serialized with it.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def cut_lineage(frame):
    """Materialize a frame in the shared checkpoint folder and read it back.

    Later stages then restart from these files, not from the raw input, when
    an executor is lost.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)
