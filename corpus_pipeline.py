"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept, and writes its own as Parquet.  From the first stage
to the mix, rows carry a unique ``_row``, since a ``doc_id`` can be missing or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import bpe, exact_dedup, line_rules, mixing, near_dedup, tables


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that are no running text, and documents that fail the quality rules."""
    others = [c for c in docs.columns if c != "text"]
    kept = line_rules.clean_lines(docs.select("text", F.struct(*others).alias("_given"))).where("kept")
    text = F.col("cleaned")
    now = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return tables.numbered(kept.select(*(now.get(c, F.col("_given").getField(c)).alias(c) for c in docs.columns)))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    kept = exact_dedup.duplicate_groups(docs).where("kept").select(tables.ROW)
    return docs.join(kept, tables.ROW, "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    kept = near_dedup.near_duplicate_classes(docs).where("kept").select(tables.ROW)
    return docs.join(kept, tables.ROW, "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, shorten or leave out documents so that the sources meet their target weights, also within stretches of the mix."""
    return mixing.mixed_documents(docs).drop(tables.ROW)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of the texts."""
    return bpe.encode(docs, tables.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", clean),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
