"""User-table replication from a captured change log.

The change topic carries JSON envelopes for several tables; the jobs here
select database ``crm``, table ``user`` and turn its changes into change rows,
retraction streams, signed append-only logs and current-state tables, in
batch or as streams.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.render import print_line, retract_line
from sluice.functions.times import format_local_time
from sluice.operators import changelog as cl
from sluice.operators.compare import table_differences
from sluice.operators.decode import REASON
from sluice.operators.gaps import broken_changes
from sluice.operators.history import row_versions
from sluice.plans.common import REJECTS_SCHEMA, new_tables, table_path
from sluice.plans.printing import export_text
from sluice.sinks import tables
from sluice.sources.topics import read_topic, stream_topic
from sluice.streaming.ingest import ingest_batch_writer, load_label
from sluice.streaming.runner import run_available, shared_dir

# Source of the user table's changes: database and table, matched exactly.
DATABASE = "crm"
TABLE = "user"

CHANGE_COLUMNS = ["id", "name", "age", "_kind", "_seq", "_step"]
SIGNED_SCHEMA = "id INT, name STRING, age INT, _seq BIGINT, _step INT, sign INT"
# The last change row of every user, deleted ones included.
STATE_SCHEMA = "id INT, is_add BOOLEAN, name STRING, age INT, _seq BIGINT, _step INT"
# The same for users that began as rows of a snapshot.
MERGED_SCHEMA = "id BIGINT, is_add BOOLEAN, name STRING, age INT, _seq BIGINT, _step INT"
# Signed change rows after the rows of a snapshot, which have no position.
SIGNED_TABLE_SCHEMA = "id BIGINT, name STRING, age INT, _seq BIGINT, _step INT, sign INT"
SNAPSHOT_LOAD = "snapshot"
RETRACT_LINES_SCHEMA = "_seq BIGINT, _step INT, line STRING"


def decode_changes(messages: DataFrame, database: str = DATABASE, table: str = TABLE) -> DataFrame:
    """Envelopes with ``reject_reason`` set for messages that cannot become change rows.

    Tombstones and changes of other tables are neither accepted rows of the
    table nor rejects; ``table_rows`` drops them.
    """
    return cl.parse_envelopes(messages).withColumn(REASON, cl.reject_reason(database, table))


def table_rows(envelopes: DataFrame, database: str = DATABASE, table: str = TABLE, start_seq: int | None = None,
               dedup: bool = True) -> DataFrame:
    """Change rows of the table from decoded envelopes."""
    return cl.change_rows(envelopes, database, table, start_seq=start_seq, dedup=dedup)


def change_rows_of(spark: SparkSession, topic: str, start_seq: int | None = None, dedup: bool = True,
                   ordered: bool = False, with_time: bool = False) -> DataFrame:
    """Change rows of the user table in a topic, optionally after a start position."""
    return cl.change_rows(cl.parse_envelopes(read_topic(spark, topic)), DATABASE, TABLE, start_seq=start_seq,
                          dedup=dedup, ordered=ordered, with_time=with_time)


def render_retraction(rows: DataFrame) -> DataFrame:
    """``(_seq, _step, line)`` with lines like ``(false,-U[1, a, 19])``."""
    line = print_line(
        [(F.col("id"), "int"), (F.col("name"), "string"), (F.col("age"), "int")], kind=F.col("_kind")
    )
    return rows.select("_seq", "_step", retract_line(F.col("_kind").isin(*cl.ADD_KINDS), line).alias("line"))


# ---------------------------------------------------------------- start position


def midlog_position(spark: SparkSession, topic: str) -> int:
    """A log position inside the topic: the last ``seq`` of the user table published
    before the middle of the topic's publish-time span.

    Stands for "the latest offset when the job first started" on a topic that
    is complete already; two one-row aggregates.
    """
    messages = read_topic(spark, topic)
    lo, hi = F.min("publish_time"), F.max("publish_time")
    middle = messages.agg(format_local_time(lo + (hi - lo) / 2)).first()[0]
    early = messages.where(F.col("publish_time") <= F.lit(middle).cast("timestamp_ntz"))
    first_half = cl.table_changes(cl.parse_envelopes(early), DATABASE, TABLE)
    value = first_half.agg(F.max("seq")).first()[0]
    return int(value) if value is not None else -1


def fixed_start(spark: SparkSession, state_dir: str, proposed: int) -> int:
    """The start position of a job: ``proposed`` on the first run, the stored one after.

    The position is kept beside the job's checkpoint, so a restart never moves it.
    """
    stored = tables.read_marker(spark, state_dir, "start_seq")
    if stored is not None:
        return int(stored)
    tables.write_marker(spark, state_dir, "start_seq", str(int(proposed)))
    return int(proposed)


def kept_start(spark: SparkSession, topic: str) -> int:
    """The start position of batch reads of a topic: found on the first read, then kept in the shared folder."""
    state = f"{shared_dir(spark)}/sluice/start-{hashlib.sha256(topic.encode()).hexdigest()[:24]}"
    stored = tables.read_marker(spark, state, "start_seq")
    return int(stored) if stored is not None else fixed_start(spark, state, midlog_position(spark, topic))


# ---------------------------------------------------------------- streaming jobs


def stream_retractions(
    spark: SparkSession,
    topic: str | DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    start_seq: int | None = None,
) -> None:
    """Stream user changes as retraction lines into a lines table keyed by ``(_seq, _step)``.

    With ``start_seq`` only changes after it are printed; the position is
    fixed on the first run and reused on every restart.  A redelivered change
    prints once.
    """
    if start_seq is not None:
        start_seq = fixed_start(spark, checkpoint.rstrip("/") + "-state", start_seq)

    def shape(envelopes: DataFrame) -> DataFrame:
        return render_retraction(table_rows(envelopes, start_seq=start_seq, dedup=False))

    writer = ingest_batch_writer(
        decode_changes, shape, target, "changes", checkpoint, quarantine=quarantine, bind_by="name",
        unique_key=["_seq", "_step"],
    )
    run_available(stream_topic(spark, topic).writeStream.foreachBatch(writer), checkpoint)


def stream_current_state(spark: SparkSession, topic: str | DataFrame, target: str, checkpoint: str) -> None:
    """Maintain the current user table from the change stream.

    ``target`` (``STATE_SCHEMA``) gets the last change of every id in each batch, with its log position,
    deletions included; nothing stored is read or rewritten.  ``live_users`` takes the newest change of each
    id, so a late older one can neither overwrite nor revive an id, and a batch that runs again, or a whole
    topic read again from a new checkpoint, changes nothing.  Run ``drop_superseded`` from time to time.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        changes = cl.last_change_per_key(table_rows(cl.parse_envelopes(batch), dedup=False))
        tables.write_load(changes, target, load_label(spark, "changes", checkpoint, batch_id), sort_by=["id"])

    run_available(stream_topic(spark, topic).writeStream.foreachBatch(add), checkpoint)


def live_users(spark: SparkSession, target: str) -> DataFrame:
    """The users of a table of last changes whose newest change is an addition."""
    return cl.newest_per_key(tables.read_table(spark, target)).where("is_add").select("id", "name", "age")


def drop_superseded(spark: SparkSession, target: str) -> None:
    """Rewrite a table of last changes with only the newest of each id, deletions included."""
    loads = tables.current_loads(spark, target)
    stored = tables.read_table(spark, target, with_load=True).where(F.col(tables.LOAD_COLUMN).isin(loads))
    if len(loads) > 1:
        tables.replace_loads(cl.newest_per_key(stored.drop(tables.LOAD_COLUMN)), target, loads)


def stream_signed_changes(
    spark: SparkSession, snapshot: DataFrame, topic: str | DataFrame, target: str, quarantine: str, checkpoint: str
) -> None:
    """Stream user changes as signed rows into a table that can only append (``SIGNED_TABLE_SCHEMA``).

    The target first gets the snapshot taken just before the log, once, with sign 1.  A change
    that only reads a snapshot row again (``op`` r) is left out; every other change row is added
    once.  ``users_by_sign`` reads the users back.
    """
    if tables.read_marker(spark, target, "snapshot_loaded") is None:
        position = [F.lit(None).cast("bigint").alias("_seq"), F.lit(None).cast("int").alias("_step")]
        tables.write_load(snapshot.select("id", "name", "age", *position, F.lit(1).alias("sign")), target, SNAPSHOT_LOAD)
        tables.write_marker(spark, target, "snapshot_loaded", "")

    def shape(envelopes: DataFrame) -> DataFrame:
        reread = (F.col("op") == "r") & F.col("after.id").isNotNull()
        known = tables.read_table(spark, target).where("_seq IS NULL").select(F.col("id").alias("_known"))
        reads = envelopes.where(reread).join(known, F.col("after.id") == F.col("_known"), "left_anti")
        changes = envelopes.where(~F.coalesce(reread, F.lit(False))).unionByName(reads)
        return cl.with_sign(table_rows(changes, dedup=False)).drop("_kind")

    writer = ingest_batch_writer(
        decode_changes, shape, target, "changes", checkpoint, quarantine=quarantine, bind_by="name",
        unique_key=["_seq", "_step"],
    )
    run_available(stream_topic(spark, topic).writeStream.foreachBatch(writer), checkpoint)


def users_by_sign(signed: DataFrame) -> DataFrame:
    """Users whose signs sum to more than 0, with that sum and the values of their newest addition."""
    newest = F.max_by(F.when(F.col("sign") == 1, F.struct("name", "age")),
                      F.when(F.col("sign") == 1, F.struct("_seq", "_step"))).alias("_newest")
    sums = signed.groupBy("id").agg(F.sum("sign").alias("net"), newest)
    return sums.where("net > 0").select("id", "_newest.name", "_newest.age", "net")


def lost_changes(snapshot: DataFrame, messages: DataFrame) -> DataFrame:
    """Users whose changes in a log do not follow from each other, and after which position changes were lost."""
    changes = cl.dedup_changes(cl.table_changes(cl.parse_envelopes(messages), DATABASE, TABLE))
    slices = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return broken_changes(snapshot, cl.expand_changes(changes, with_op=True), "id", ["name", "age"], slices)


# ---------------------------------------------------------------- queries over a folder of tables


def _topic(folder: str) -> str:
    return table_path(folder, "user_change_topic")


def cdc_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows of ``crm.user`` in log order; a redelivered change counts once."""
    return change_rows_of(spark, _topic(folder), ordered=True).select(*CHANGE_COLUMNS)


def cdc_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages that cannot be read, or lack a needed image, written to a quarantine table."""
    bad = cl.change_rejects(cl.parse_envelopes(read_topic(spark, _topic(folder))), DATABASE, TABLE)
    _, paths = new_tables(spark, "cdc-rejects", quarantine=REJECTS_SCHEMA)
    tables.append(bad, paths["quarantine"])
    return tables.read_table(spark, paths["quarantine"])


def retract_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows flagged as additions (``+I``, ``+U``) or retractions (``-U``, ``-D``)."""
    rows = change_rows_of(spark, _topic(folder), ordered=True).select(*CHANGE_COLUMNS)
    return cl.with_retract_flag(rows)


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The user table the whole change log describes: one row per live id."""
    return cl.current_state(change_rows_of(spark, _topic(folder), dedup=False))


def cdc_from_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows after a start position inside the log (see ``midlog_position``)."""
    start = kept_start(spark, _topic(folder))
    return change_rows_of(spark, _topic(folder), start_seq=start, ordered=True).select(*CHANGE_COLUMNS)


def current_state_from_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Current user table from the changes after the start position only."""
    start = kept_start(spark, _topic(folder))
    return cl.current_state(change_rows_of(spark, _topic(folder), start_seq=start, dedup=False))


def changelog_append(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows with a sign appended to an append-only table, each ``(_seq, _step)`` once."""
    root, paths = new_tables(spark, "changelog-append", changes=SIGNED_SCHEMA, quarantine=REJECTS_SCHEMA)

    def shape(envelopes: DataFrame) -> DataFrame:
        return cl.with_sign(table_rows(envelopes, dedup=False)).drop("_kind")

    writer = ingest_batch_writer(
        decode_changes, shape, paths["changes"], "changes", f"{root}/checkpoint", quarantine=paths["quarantine"], bind_by="name",
        unique_key=["_seq", "_step"],
    )
    run_available(stream_topic(spark, _topic(folder)).writeStream.foreachBatch(writer), f"{root}/checkpoint")
    return tables.read_table(spark, paths["changes"]).orderBy("_seq", "_step")


def user_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The user snapshot with the whole change log merged in."""
    _, paths = new_tables(spark, "user-snapshot-merge", users=MERGED_SCHEMA)
    load_snapshot(spark.read.parquet(table_path(folder, "user_info")), paths["users"])
    merge_log_into(spark, _topic(folder), paths["users"])
    return live_users(spark, paths["users"])


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every user, from the snapshot and the change log, with the time it was valid."""
    snapshot = spark.read.parquet(table_path(folder, "user_info"))
    changes = change_rows_of(spark, _topic(folder), with_time=True)
    return row_versions(snapshot, changes, "id", ["name", "age"], int(spark.conf.get("spark.sql.shuffle.partitions")))


def user_replica_check(spark: SparkSession, folder: str) -> DataFrame:
    """Users on which the old snapshot, as a replica, and the table after all changes disagree."""
    replica = spark.read.parquet(table_path(folder, "user_info"))
    source = cl.merge_changes(replica, change_rows_of(spark, _topic(folder), dedup=False))
    return table_differences(source, replica, "id", ["name", "age"])


def changelog_to_warehouse_stream(spark: SparkSession, folder: str) -> DataFrame:
    """User changes streamed as signed rows into an append-only table; returns the users it describes."""
    root, paths = new_tables(spark, "changelog-to-warehouse", changes=SIGNED_TABLE_SCHEMA, quarantine=REJECTS_SCHEMA)
    snapshot = spark.read.parquet(table_path(folder, "user_info"))
    stream_signed_changes(spark, snapshot, _topic(folder), paths["changes"], paths["quarantine"], f"{root}/checkpoint")
    return users_by_sign(tables.read_table(spark, paths["changes"]))


def load_snapshot(snapshot: DataFrame, target: str) -> None:
    """Begin a merged user table (``MERGED_SCHEMA``) with a snapshot, whose rows are older than every change."""
    first = [F.lit(-1).cast("bigint").alias("_seq"), F.lit(0).alias("_step")]
    tables.write_load(snapshot.select("id", F.lit(True).alias("is_add"), "name", "age", *first), target, SNAPSHOT_LOAD)


def merge_log_into(spark: SparkSession, topic: str, target: str) -> None:
    """Apply a change log to a merged user table as upserts and deletes; ``live_users`` reads it.

    The log is reduced to the last change of each id, and those that the table lacks are added to it
    with their positions, so a run with the same log adds nothing and a change that reaches the topic late
    still counts if it is its id's last.  The greatest applied ``seq`` is noted beside the table.
    """
    position = Observation()
    rows = change_rows_of(spark, topic, dedup=False).observe(position, F.max("_seq").alias("last"))
    last = cl.last_change_per_key(rows.withColumn("id", F.col("id").cast("bigint")))
    known = tables.read_table(spark, target).select("id", "_seq", "_step")
    tables.append(last.join(known, ["id", "_seq", "_step"], "left_anti"), target)
    if position.get["last"] is not None:
        tables.write_marker(spark, target, "last_applied_seq", str(position.get["last"]))


def cdc_full_retract_print(spark: SparkSession, folder: str) -> DataFrame:
    """Every user change from the start of the log printed as additions and retractions."""
    root, paths = new_tables(spark, "cdc-full-retract-print", lines=RETRACT_LINES_SCHEMA, quarantine=REJECTS_SCHEMA)
    stream_retractions(spark, _topic(folder), paths["lines"], paths["quarantine"], f"{root}/checkpoint")
    export_text(spark, paths["lines"], f"{root}/text")
    return tables.read_table(spark, paths["lines"]).orderBy("_seq", "_step")


def cdc_to_retract_print(spark: SparkSession, folder: str) -> DataFrame:
    """User changes after the job's start position printed as additions and retractions."""
    root, paths = new_tables(spark, "cdc-to-retract-print", lines=RETRACT_LINES_SCHEMA, quarantine=REJECTS_SCHEMA)
    start = midlog_position(spark, _topic(folder))
    stream_retractions(
        spark, _topic(folder), paths["lines"], paths["quarantine"], f"{root}/checkpoint", start_seq=start
    )
    export_text(spark, paths["lines"], f"{root}/text")
    return tables.read_table(spark, paths["lines"]).orderBy("_seq", "_step")


def current_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The current user table maintained by a stream of the change log."""
    root, paths = new_tables(spark, "current-state-stream", users=STATE_SCHEMA)
    stream_current_state(spark, _topic(folder), paths["users"], f"{root}/checkpoint")
    return live_users(spark, paths["users"])

