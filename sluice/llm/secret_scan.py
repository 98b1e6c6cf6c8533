"""Secret scans with a trigram inverted index.

Each rule's regular expression gives a Boolean query over trigrams: every match
contains all trigrams of one of its alternatives.  The index lists, for each
trigram that a query asks for, the documents that hold it.  Documents whose
trigrams answer a query are candidates, and only they are searched with the
rules' expressions.  A rule without a mandatory trigram searches every document.

The texts are never shuffled: candidates are marked where texts are read, by a filter of
fixed size made from their ids.  It may mark a few other documents, which are then searched in vain.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import tables


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has fewer than ``least`` characters do not count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Runs of 32 characters or more; shorter runs are no match, so they need not be found first.
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: More alternatives than this are cut into shorter pieces.
_MOST_STRINGS = 32


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams, in lower case, that a match needs: all parts hold, a part if one of its sets is in the text.

    The expression is read as sequences of exact strings; characters that can vary end a sequence.
    """
    parts: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        sets = {frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in strings}
        if all(sets):  # a set that holds another whole set adds nothing to the choice
            parts.append(sorted((a for a in sets if not any(b < a for b in sets)), key=sorted))

    def exact(items) -> set[str] | None:
        """All strings that the items match, or None where they are not few."""
        found = {""}
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                new = {chr(value)}
            elif name == "SUBPATTERN":
                new = exact(value[3])
            elif name == "BRANCH":
                sides = [exact(side) for side in value[1]]
                new = None if None in sides else set().union(*sides)
            elif name == "MAX_REPEAT" and value[1] == 1:
                new = exact(value[2])
                new = new and new | ({""} if value[0] == 0 else set())
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                new = {chr(c) for _, c in value}
            else:
                new = None
            if new is None or len(found) * len(new) > _MOST_STRINGS:
                return None
            found = {a + b for a in found for b in new}
        return found

    strings = {""}
    for item in re._parser.parse(pattern):
        new = exact([item])
        joined = {a + b for a in strings for b in new} if new else None
        if joined is None or len(joined) > _MOST_STRINGS:
            close(strings)
            strings = new or {""}
        else:
            strings = joined
    close(strings)
    return parts


#: Matches whose places are added up at a time.
RUN = 256


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(``doc_id``, ``kinds``): the rules whose trigram query each document answers, from the inverted index."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for part in query for choice in part for t in choice})
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    postings = lowered.select("doc_id", F.explode(held).alias("trigram"))
    found = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))

    def answers(query: list[list[frozenset[str]]]) -> Column:
        has = {t: F.array_contains("trigrams", t) for t in trigrams}
        every = [reduce(Column.__or__, (reduce(Column.__and__, (has[t] for t in sorted(c))) for c in part)) for part in query]
        return reduce(Column.__and__, every)

    kinds = F.array_compact(F.array(*(F.when(answers(query), F.lit(kind)) for kind, query in queries.items())))
    return found.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """The (start, order, end) of all matches that count, in code points."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    between = F.split(text, rule.pattern, -1)
    rows = F.zip_with(F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), whole.alias("match")), checked, lambda a, b: F.struct(
        F.char_length(a["gap"]).alias("gap"), F.char_length(a["match"]).alias("size"), (F.char_length(b) >= rule.least).alias("counts")))
    span = "struct<start:int,kind:int,end:int>"

    def state(at: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), spans.alias("spans"))

    def step(done: Column, row: Column) -> Column:
        start = done["at"] + row["gap"]
        end = start + row["size"]
        found = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end")))
        return state(end, F.when(row["counts"], F.concat(done["spans"], found)).otherwise(done["spans"]))

    def run(done: Column, part: Column) -> Column:
        found = F.aggregate(part, state(done["at"], F.array().cast(f"array<{span}>")), step)
        return state(found["at"], F.concat(done["spans"], F.array(found["spans"])))

    # A list is copied whenever it grows, so long ones are put together from runs.
    runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(rows) / RUN).cast("int")), lambda i: F.slice(rows, i * RUN + 1, F.lit(RUN)))
    return F.flatten(F.aggregate(runs, state(F.lit(0), F.array().cast(f"array<array<{span}>>")), run)["spans"])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``secrets``: the (``start``, ``kind``, ``end``) of every secret in the whole text, by start and rule.

    ``kind`` is the rule's number; places count code points, the end is exclusive.  The matches of a rule do not
    overlap, those of different rules may.  A null text counts as empty.  Rows that repeat a ``doc_id`` share
    their candidates and are searched each by itself.
    """
    texts = tables.with_text(documents).withColumn("_id", F.xxhash64("doc_id"))
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    found = candidates(texts, rules).select(F.xxhash64("doc_id").alias("_id"))
    marked = tables.marked_likely(texts, "_id", found, "_candidate")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = [
        F.when((F.col("_candidate") if rule.kind in indexed else F.lit(True)) & F.col("text").rlike(rule.pattern),
               _matches(F.col("text"), rule, order)).otherwise(none)
        for order, rule in enumerate(rules)
    ]
    return marked.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("_id", "_candidate")


def secret_digests(documents: DataFrame) -> DataFrame:
    """Per document the secrets of each base kind, a digest of their places, and the places of all secrets."""
    rules = BASE_RULES + MORE_RULES
    names = F.array(*(F.lit(rule.kind) for rule in rules))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = find_secrets(documents.select("doc_id", "text"), rules).select("doc_id", "secrets")
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{rule.kind}") for k, rule in enumerate(BASE_RULES)]
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in all documents."""
    return secret_digests(tables.read(spark, folder, "documents"))
