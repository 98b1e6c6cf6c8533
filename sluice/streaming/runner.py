"""Running streaming jobs and placing their working files.

Checkpoints and job outputs live under the shared folder the session names
in ``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses).
On a local-mode session without that setting a fresh temporary folder is
used; on a cluster the setting is required, because a machine-local folder
would not survive the loss of an executor or the driver's host.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="sluice-")
        return _LOCAL_FALLBACK[key]
    raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/sluice/{name}-{uuid.uuid4().hex[:12]}"


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start a stream that processes everything available now, then stops.

    The checkpoint records the read position, so running it again later picks
    up only what arrived since.  Errors of the query are raised here.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def run_all_available(writers: list[tuple[DataStreamWriter, str]]) -> list[StreamingQuery]:
    """Start several ``availableNow`` streams at once, each with its own checkpoint, and
    wait for all of them; the first error is raised after every query has stopped."""
    queries = [w.option("checkpointLocation", ck).trigger(availableNow=True).start() for w, ck in writers]
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
    return queries
