"""Mixing sources to target weights by a low-discrepancy schedule.

Every source is a shuffled stream of words, cut into blocks of equal length.
The mix is a row of slots; the points of the golden-ratio sequence, mapped
through the sources' cumulative shares, say which source fills each slot, so
that every stretch of the mix holds the sources in their target proportions.
The slots of a source are ranked and take its blocks in turn, from the start
again once all are used; its last block is cut where the target is reached.

Ranks and word positions are running totals in two steps, within cells and over
the cells' sums, so no source passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm import tables

BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
#: Weights of the sources in their order, repeating.
WEIGHTS = (1, 2, 3)
#: A source is used this many times at most.
MOST_PASSES = 3
#: Parts of the interval from 0 to 1 by which points find their source.
SHARE_CELLS = 1024


def running_total(rows: DataFrame, group: str, cell: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the rows before each in its group; cells must follow the order."""
    sums = rows.groupBy(group, cell).agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, cell, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum(amount).over(within), F.lit(0))
    return rows.join(sums, [group, cell]).withColumn(name, total).drop("_before")


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Add ``number`` and ``target`` words to the table (source, source_size) of all sources.

    Sources in order, null last, get the weights in turn and share the words of all.  No target exceeds
    ``most`` times its source; the excess goes to the others by weight.  Taken by rising size per weight,
    a source is at its limit exactly if its even share of what the ones before leave would exceed it.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights)).cast("int") + 1)
    rows = sources.withColumn("number", F.row_number().over(ordered) - 1).withColumn("weight", weight)
    limit = most * F.col("source_size")
    everything = Window.orderBy(limit / F.col("weight"), "number")
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    after = everything.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= limit)
    shared = F.min(F.when(~F.col("full"), F.struct(limit / F.col("weight"), "number", "level"))).over(all_rows)["level"]
    target = F.when(F.col("full"), limit.cast("double")).otherwise(F.col("weight") * shared)
    return rows.select("source", "source_size", "number", target.alias("target"))


def _slots(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """The mix: each ``slot`` with its source's ``number`` and its ``rank`` among that source's slots."""
    needed = sources.where("slots > 0")
    total = needed.agg(F.sum("slots")).first()[0] or 0
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = needed.withColumn("high", F.sum("slots").over(upto) / F.lit(max(total, 1)))
    shares = shares.withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("number")))
    cells = F.sequence(F.floor(F.col("low") * SHARE_CELLS), F.floor(F.col("high") * SHARE_CELLS))
    shares = shares.select("number", "slots", "low", "high", F.explode(cells).alias("part"))
    points = spark.range(total).withColumnRenamed("id", "slot").withColumn("point", (F.col("slot") * GOLDEN) % 1)
    points = points.withColumn("part", F.floor(F.col("point") * SHARE_CELLS)).join(shares, "part")
    points = points.where("point >= low AND point < high").select("number", "slot", "slots")
    points = points.withColumn("cell", F.floor(F.col("slot") / max(1, int(total**0.5))))
    ranked = running_total(points, "number", "cell", ["slot"], F.lit(1), "rank")
    # The sequence misses a source's share by a few slots at most: spare ones go, missing ones follow at the end.
    given = ranked.groupBy("number").agg(F.count("*").alias("given"))
    short = needed.join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots")
    short = short.select("number", F.explode(F.sequence("given", F.col("slots") - 1)).alias("rank"))
    return ranked.where("rank < slots").select("number", "slot", "rank").unionByName(
        short.select("number", (F.lit(total) + F.col("rank")).alias("slot"), "rank"))


def mix(documents: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes, and the pieces of them that the mix takes.

    Documents: ``row`` (unique), ``doc_id``, ``size``, ``source_size``, ``target``, and ``_row`` if given.  Pieces: ``slot``, ``row``,
    ``pass`` (0 for the first use), ``first_word`` and ``n_words`` of the document.  Documents without words, with
    a null text for one, are in no piece.  Rows that repeat a ``doc_id`` are mixed as documents of their own.
    """
    spark = documents.sparkSession
    given = [tables.ROW] if tables.ROW in documents.columns else []
    size = F.coalesce(F.regexp_count("text", F.lit(tables.WORD)), F.lit(0)).cast("long")
    sized = tables.stored(documents.select("doc_id", "source", size.alias("size"), *given), "mix-sizes")
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    words = F.least(F.round("target").cast("long"), MOST_PASSES * F.col("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words)
    rest = F.when(F.col("source_size") > 0, F.col("words") % F.col("source_size")).otherwise(0)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("words", words).withColumn("blocks", blocks).withColumn("rest", rest).withColumn("passes", passes)
    sources = sources.withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
    sources = tables.stored(sources, "mix-sources")

    cells = max(1, int(sized.count() ** 0.5))
    shuffled = F.xxhash64("doc_id", "size")
    rows = sized.join(sources.select(F.col("source").alias("_source"), "number", "source_size", "target"),
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
    rows = rows.withColumn("order", shuffled).withColumn("cell", F.floor((F.col("order") / 2.0**64 + 0.5) * cells))
    rows = running_total(rows, "number", "cell", ["order", "doc_id", *given], F.col("size"), "start")
    place = F.row_number().over(Window.partitionBy("number", "cell").orderBy("order", "doc_id", *given))
    rows = tables.stored(rows.withColumn("row", F.struct("number", "cell", place.alias("place"))), "mix-rows")

    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)))
    parts = rows.where("size > 0").select("row", "number", "start", "size", block.alias("block"))
    slots = _slots(spark, sources).join(sources.select("number", "blocks", "passes", "rest"), "number")
    slots = slots.select("number", "slot", F.floor(F.col("rank") / F.col("blocks")).alias("pass"), (F.col("rank") % F.col("blocks")).alias("block"),
                         F.when(F.col("rank") >= F.col("passes") * F.col("blocks"), F.col("rest")).alias("stop"))
    first = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words, "stop")
    pieces = parts.join(slots, ["number", "block"]).select(
        "slot", "row", "pass", (first - F.col("start")).alias("first_word"), (end - first).alias("n_words"))
    return rows.select("row", "doc_id", "size", "source_size", "target", *given), pieces.where("n_words > 0")


def mixed_amounts(documents: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and how many of its words the mix takes."""
    rows, pieces = mix(documents)
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by the weights of their sources."""
    return mixed_amounts(tables.read(spark, folder, "documents"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with the given columns: one row for each use of a document.

    Rows stand in the order of the schedule, by the first slot that a use fills, also across files once written.
    A use that ends where its source's target is reached has only the words up to there.  ``n_chars`` follows.
    """
    columns, documents = documents.columns, tables.with_rows(documents)
    rows, pieces = mix(documents)
    uses = pieces.groupBy("row", "pass").agg(F.sum("n_words").alias("n_words"), F.min("slot").alias("slot"))
    uses = uses.join(rows.select("row", tables.ROW, "size"), "row").select(
        tables.ROW, F.struct("slot", "n_words", (F.col("n_words") == F.col("size")).alias("whole")).alias("_use"))
    joined = documents.join(uses, tables.ROW).repartitionByRange("_use.slot").sortWithinPartitions("_use.slot")
    words = F.regexp_extract_all("text", F.lit(f"(?:{tables.SPACES})?{tables.WORD}"), F.lit(0))
    words = F.array_join(F.slice(words, F.lit(1), F.col("_use.n_words").cast("int")), "")
    text = F.when(F.col("_use.whole"), F.col("text")).otherwise(words)
    changed = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in documents.columns else {})
    return joined.withColumns(changed).select(*columns)
