"""Where jobs write: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_ROOT_NAME = "duebook"
# Layout and encoding version of everything kept between runs (tables, stream
# checkpoints, row fingerprints).  Changing how stored state is encoded must
# change this, so new runs never merge into state written the old way.
STATE_FORMAT = "state-6"


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else the one given to ``setCheckpointDir``.

    On a cluster one of them must be set: jobs never write to a
    machine-local folder there.  A local session without it gets a fresh
    temporary folder, which is also registered as the checkpoint directory.
    """
    configured = spark.conf.get(_CONF_KEY, None)
    sc = _context(spark)
    if not configured and sc is not None:
        configured = sc.getConf().get(_CONF_KEY, None)
    if configured:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc is not None and sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF_KEY} to a shared folder before running receivables jobs on a cluster")
    root = tempfile.mkdtemp(prefix="duebook-")
    spark.conf.set(_CONF_KEY, root)
    sc.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under ``<checkpoint dir>/duebook/<state format>``."""
    return "/".join([checkpoint_root(spark), _ROOT_NAME, STATE_FORMAT, *parts])


def source_key(path: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def fresh_run_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder for one run's output."""
    return workspace(spark, *parts, uuid.uuid4().hex)


def default_parallelism(spark: SparkSession) -> int | None:
    sc = _context(spark)
    return sc.defaultParallelism if sc is not None else None
