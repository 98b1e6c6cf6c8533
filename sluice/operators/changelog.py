"""Change-log operators.

Captured change events arrive as JSON envelopes

    {"op", "before", "after", "source": {"db", "table", ...}, "ts_ms", "seq"}

with ``op`` one of ``r`` (snapshot read), ``c``, ``u``, ``d`` and ``seq`` the
unique, rising log position.  A Spark row carries no row kind, so the kind
becomes data: each change expands into *change rows*

    op r, c  ->  (+I, after, _step 1)
    op u     ->  (-U, before, _step 0), (+U, after, _step 1)
    op d     ->  (-D, before, _step 0)

and ``(_seq, _step)`` orders them, so no result depends on arrival order or
partitioning.  All operators are column expressions plus, where the meaning
needs it, one hash shuffle: de-duplication on ``seq`` and the latest change per
key.  The latest change per key is a ``max_by`` aggregate, which Spark
combines map-side, so a hot key reaches the shuffle as one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.json import parse_object, single_json_object
from sluice.functions.numbers import parse_int
from sluice.functions.text import is_blank_payload, is_valid_text
from sluice.operators.decode import cached_columns, one_row_per_input

OPS = ("r", "c", "u", "d")
ADD_KINDS = ("+I", "+U")

# Image columns of the user table and their types, as declared by the change table.
USER_IMAGE = (("id", "int"), ("name", "string"), ("age", "int"))


def _image_schema(image: tuple[tuple[str, str], ...]) -> str:
    # Images are read as text so a value of an unexpected type never voids the envelope.
    return "STRUCT<" + ", ".join(f"`{n}`: STRING" for n, _ in image) + ">"


def parse_envelopes(
    messages: DataFrame,
    image: tuple[tuple[str, str], ...] = USER_IMAGE,
    value_col: str = "value",
) -> DataFrame:
    """Parse change envelopes; one row per message.

    Output columns: the message columns (``value`` renamed ``payload``), ``op``,
    ``seq`` (BIGINT), ``db``, ``table``, ``before`` and ``after`` (structs of
    the typed image columns, null when absent), ``ts_ms`` (BIGINT, time of the change), ``image_misfit`` (a value of an
    image does not fit its type) and ``envelope_ok``: the
    payload is valid UTF-8 holding one JSON object with a known ``op`` and an
    integer ``seq``.  A tombstone (null payload) has ``envelope_ok`` null.

    The trimmed text, the parsed envelope and the typed images are projected in
    turn, so each is computed once; the generator at the end only refers to them.
    Typing the images inside the generator would repeat every check and make a
    method too large for the JVM to compile.
    """
    image = tuple(image)
    cols = cached_columns(messages.sparkSession, ("envelope", image), lambda: _envelope_columns(image))
    messages = messages.withColumnRenamed(value_col, "payload")
    staged = messages.select("*", cols["text"]).select("*", cols["parsed"]).select("*", *cols["typed"])
    return one_row_per_input(staged, messages.columns, cols["out"])


def _envelope_columns(image: tuple[tuple[str, str], ...]) -> dict:
    """The envelope parser's column expressions, built once per image layout and application."""
    text = F.col("_text")
    img = _image_schema(image)
    parsed = parse_object(
        text, f"op: STRING, before: {img}, after: {img}, source: STRUCT<db: STRING, `table`: STRING>, seq: BIGINT, ts_ms: STRING"
    )
    env = F.col("_env")["v"]
    # seq is read as BIGINT: a quoted, fractional or out-of-range value marks the record corrupt.
    seq = env["seq"]
    ok = (
        ~is_blank_payload(F.col("payload"))
        & is_valid_text(F.col("payload"))
        & single_json_object(text, F.col("_env"))
        & env["op"].isin(*OPS)
        & seq.isNotNull()
    )

    def typed(side: str) -> list[Column]:
        s = env[side]
        return [(parse_int(s[n], t, trim=False) if t in ("int", "bigint") else s[n]).alias(f"_{side}_{n}") for n, t in image]

    def typed_image(side: str) -> Column:
        return F.when(env[side].isNotNull(), F.struct(*[F.col(f"_{side}_{n}").alias(n) for n, _ in image]))

    def misfit(side: str) -> Column:
        lost = [env[side][n].isNotNull() & F.col(f"_{side}_{n}").isNull() for n, t in image if t in ("int", "bigint")]
        return env[side].isNotNull() & reduce(Column.__or__, lost, F.lit(False))

    return {
        "text": F.trim(F.col("payload").cast("string"), F.lit(" \t\r\n")).alias("_text"),
        "parsed": parsed.alias("_env"),
        "typed": typed("before") + typed("after") + [parse_int(env["ts_ms"], "bigint").alias("_ts_ms")],
        "out": [
            env["op"].alias("op"),
            seq.alias("seq"),
            env["source"]["db"].alias("db"),
            env["source"]["table"].alias("table"),
            typed_image("before").alias("before"),
            typed_image("after").alias("after"),
            F.col("_ts_ms").alias("ts_ms"),
            (misfit("before") | misfit("after")).alias("image_misfit"),
            F.when(F.col("payload").isNotNull(), F.coalesce(ok, F.lit(False))).alias("envelope_ok"),
        ],
    }


def _missing_image_reason() -> Column:
    op = F.col("op")
    return (
        F.when(op.isin("u", "d") & F.col("before").isNull(), F.lit("no_before"))
        .when(op.isin("r", "c", "u") & F.col("after").isNull(), F.lit("no_after"))
        .when(F.col("image_misfit"), F.lit("bad_image"))
    )


def _of_table(database: str, table: str) -> Column:
    # Exact, case-sensitive match on the source database and table.
    return (F.col("db") == F.lit(database)) & (F.col("table") == F.lit(table))


def reject_reason(database: str, table: str) -> Column:
    """Why an envelope cannot become change rows; null for tombstones and other tables' changes."""
    return F.when(~F.col("envelope_ok"), F.lit("malformed")).when(_of_table(database, table), _missing_image_reason())


def change_rejects(envelopes: DataFrame, database: str, table: str, id_col: str = "msg_id") -> DataFrame:
    """Messages that cannot become change rows: ``(msg_id, reason, payload)``.

    ``malformed`` for any non-null payload that is not a readable envelope;
    for changes of the given table, ``no_before`` / ``no_after`` when the
    image its operation needs is missing, and ``bad_image`` when a value of an
    image does not fit its declared type.  Tombstones and other tables'
    changes are not rejects.  Copies of a message count once.
    """
    reason = reject_reason(database, table)
    return (
        envelopes.where(F.col("payload").isNotNull())
        .select(F.col(id_col), reason.alias("reason"), F.col("payload"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates([id_col])
    )


def table_changes(envelopes: DataFrame, database: str, table: str) -> DataFrame:
    """Readable envelopes of one table that carry the images their operation needs."""
    return envelopes.where(
        F.col("envelope_ok") & _of_table(database, table) & _missing_image_reason().isNull()
    ).select("seq", "op", "before", "after", "ts_ms")


def expand_changes(
    changes: DataFrame, image: tuple[tuple[str, str], ...] = USER_IMAGE, with_time: bool = False, with_op: bool = False
) -> DataFrame:
    """Change rows ``(image columns..., _kind, _seq, _step)`` from table changes, with ``_ms`` and ``_op`` if asked for."""
    names = [n for n, _ in image]

    def row(side: str, kind: str, step: int) -> Column:
        return F.struct(
            *[F.col(side)[n].alias(n) for n in names],
            F.lit(kind).alias("_kind"),
            F.col("seq").alias("_seq"),
            F.lit(step).cast("int").alias("_step"),
            *([F.col("ts_ms").alias("_ms")] if with_time else []),
            *([F.col("op").alias("_op")] if with_op else []),
        )

    op = F.col("op")
    rows = (
        F.when(op.isin("r", "c"), F.array(row("after", "+I", 1)))
        .when(op == "u", F.array(row("before", "-U", 0), row("after", "+U", 1)))
        .when(op == "d", F.array(row("before", "-D", 0)))
    )
    return changes.select(F.inline(rows))


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One envelope per ``seq``: a redelivered change counts once."""
    return changes.dropDuplicates(["seq"])


def change_rows(
    envelopes: DataFrame,
    database: str,
    table: str,
    start_seq: int | None = None,
    image: tuple[tuple[str, str], ...] = USER_IMAGE,
    dedup: bool = True,
    ordered: bool = False,
    with_time: bool = False,
) -> DataFrame:
    """Change rows of one table, optionally only those after ``start_seq``.

    The position filter runs before any shuffle.  With ``ordered`` the rows
    come out sorted by ``(_seq, _step)`` using a single range shuffle on
    ``seq``: range partitions already cluster each ``seq``, so the
    de-duplication needs no second exchange, and sorting within partitions
    finishes the global order.
    """
    changes = table_changes(envelopes, database, table)
    if start_seq is not None:
        changes = changes.where(F.col("seq") > F.lit(start_seq))
    if ordered:
        changes = changes.repartitionByRange("seq")
    if dedup:
        changes = dedup_changes(changes)
    rows = expand_changes(changes, image, with_time)
    if ordered:
        rows = rows.sortWithinPartitions("_seq", "_step")
    return rows


def with_retract_flag(rows: DataFrame) -> DataFrame:
    """Add ``is_add``: true for ``+I`` and ``+U``, false for ``-U`` and ``-D``."""
    return rows.withColumn("is_add", F.col("_kind").isin(*ADD_KINDS))


def with_sign(rows: DataFrame) -> DataFrame:
    """Add ``sign``: 1 for an addition, -1 for a retraction."""
    return rows.withColumn(
        "sign", F.when(F.col("_kind").isin(*ADD_KINDS), F.lit(1)).otherwise(F.lit(-1)).cast("int")
    )


def last_change_per_key(rows: DataFrame, key: str = "id", columns: tuple[str, ...] = ("name", "age")) -> DataFrame:
    """For each key, its change row with the greatest ``(_seq, _step)``.

    Output: key, ``is_add``, the image columns, ``_seq`` and ``_step``.  Built
    on ``max_by`` so Spark aggregates partially before the shuffle; copies of
    a change do not change the result.
    """
    last = F.max_by(
        F.struct(
            F.col("_kind").isin(*ADD_KINDS).alias("is_add"),
            *[F.col(c) for c in columns],
            F.col("_seq"),
            F.col("_step"),
        ),
        F.struct(F.col("_seq"), F.col("_step")),
    ).alias("_last")
    return rows.groupBy(key).agg(last).select(
        key,
        F.col("_last.is_add").alias("is_add"),
        *[F.col(f"_last.{c}").alias(c) for c in columns],
        F.col("_last._seq").alias("_seq"),
        F.col("_last._step").alias("_step"),
    )


def newest_per_key(last: DataFrame, key: str = "id") -> DataFrame:
    """Of several ``last_change_per_key`` rows of a key, the one with the greatest ``(_seq, _step)``."""
    others = [c for c in last.columns if c != key]
    newest = F.max_by(F.struct(*others), F.struct("_seq", "_step")).alias("_newest")
    return last.groupBy(key).agg(newest).select(key, "_newest.*")


def current_state(rows: DataFrame, key: str = "id", columns: tuple[str, ...] = ("name", "age")) -> DataFrame:
    """The keyed table a change log describes: keys whose last change is an addition."""
    return last_change_per_key(rows, key, columns).where(F.col("is_add")).select(key, *columns)


def apply_last_changes(
    snapshot: DataFrame,
    last: DataFrame,
    key: str = "id",
    columns: tuple[str, ...] = ("name", "age"),
) -> DataFrame:
    """Apply the last change per key (``last_change_per_key`` output) to a table.

    Keys without a change keep their row; keys whose last change is an
    addition take its values; the others are removed.  One full outer join
    on the key, so each side is read once.
    """
    changes = last.select(
        F.col(key).cast(snapshot.schema[key].dataType).alias(key),
        F.col("is_add").alias("_last_is_add"),
        *[F.col(c).alias(f"_last_{c}") for c in columns],
    )
    joined = snapshot.select(key, *columns).join(changes, key, "full_outer")
    untouched = F.col("_last_is_add").isNull()
    return joined.where(untouched | F.col("_last_is_add")).select(
        key, *[F.when(untouched, F.col(c)).otherwise(F.col(f"_last_{c}")).alias(c) for c in columns]
    )


def merge_changes(
    snapshot: DataFrame,
    rows: DataFrame,
    key: str = "id",
    columns: tuple[str, ...] = ("name", "age"),
) -> DataFrame:
    """Apply change rows to a snapshot of the table taken just before the log.

    Keys the log never touches keep their snapshot row; touched keys follow
    their last change row (present if an addition, absent otherwise).  Keys
    compare as integers of the snapshot's key type.  The change log is read
    and reduced once; the key is cast before the reduction so the join can
    use the reduction's partitioning without another shuffle.
    """
    typed_rows = rows.withColumn(key, F.col(key).cast(snapshot.schema[key].dataType))
    return apply_last_changes(snapshot, last_change_per_key(typed_rows, key, columns), key, columns)
