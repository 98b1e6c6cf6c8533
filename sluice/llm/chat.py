"""Chat formatting by prefix-target expansion.

A conversation becomes one text in which every turn is marked.  Each assistant
turn then gives a training example of its own: all turns before it are the
context, and only the reply is trained on.

Control characters inside roles and texts are followed by a backslash, so no
text can imitate a turn mark and everything can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#<:])", r"$1\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#<:])\\", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per ``conv_id`` its turns as one text, ``formatted``, and the ``targets`` in it.

    A target (``start``, ``end``: code points, end exclusive) is the escaped text of an assistant turn.  Turns
    stand in order of ``turn``, of equals by role and text, nulls first; repeated turns stay.  A null role or
    text counts as empty.  Other columns are not used.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), _escape(role), F.lit(BETWEEN))
    marked = turns.select("conv_id", F.struct("turn", "role", "text", head.alias("head"), _escape(text).alias("body"),
                                              (role == TRAINED_ROLE).alias("trained")).alias("turn"))
    ordered = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(CLOSE))), "")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("targets"))

    def step(state: Column, turn: Column) -> Column:
        begin = state.at + F.char_length(turn["head"])
        end = begin + F.char_length(turn["body"])
        target = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(CLOSE)).alias("at"),
                        F.when(turn["trained"], F.concat(state.targets, target)).otherwise(state.targets).alias("targets"))

    return ordered.select("conv_id", formatted.alias("formatted"), F.aggregate("turns", start, step).targets.alias("targets"))


def examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of formatted conversations: ``context``, and the ``reply`` to train on."""
    return _expanded(conversations, "conv_id").where("example IS NOT NULL")


def _expanded(conversations: DataFrame, *kept: str) -> DataFrame:
    """The examples with the named columns of their conversations; one without examples gives a row of nulls."""
    rows = conversations.select(*kept, "formatted", F.posexplode_outer("targets").alias("example", "target"))
    return rows.select(*kept, "example", F.substring("formatted", F.lit(1), F.col("target.start")).alias("context"),
                       F.substring("formatted", F.col("target.start") + 1, F.col("target.end") - F.col("target.start")).alias("reply"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn, read back from a formatted conversation."""
    parts = F.split(formatted, CLOSE)

    def turn(part: Column) -> Column:
        cut = F.instr(part, BETWEEN)
        return F.struct(_unescape(F.substring(part, F.lit(len(OPEN) + 1), cut - len(OPEN) - 1)).alias("role"),
                        _unescape(F.substring(part, cut + len(BETWEEN), F.char_length(part))).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of all turns, read back from the formatted conversation, and of what its examples train on.

    ``formatted_chars`` is the length of all examples of the conversation, each with its whole context.
    """
    read = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = read.withColumn("n_turns", F.size("turns").cast("long")).withColumn("turns_sha256", F.sha2(lines, 256))
    rows = _expanded(read, "conv_id", "n_turns", "turns_sha256")
    length = F.char_length("context") + F.char_length("reply") + len(CLOSE)
    replies = F.sort_array(F.collect_list(F.struct("example", _unescape(F.col("reply")).alias("text"))))
    found = rows.groupBy("conv_id", "n_turns", "turns_sha256").agg(replies.alias("replies"), F.coalesce(F.sum(length), F.lit(0)).alias("formatted_chars"))
    found = found.withColumn("loss", F.array_join("replies.text", ""))
    return found.select("conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
