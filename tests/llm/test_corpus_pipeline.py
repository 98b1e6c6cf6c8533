"""The stages of the corpus pipeline, one after the other, over made-up documents."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import tables


def test_documents_without_an_id_of_their_own_pass_all_stages_once(spark, documents):
    pick = random.Random(9)
    prose = ["\n".join(" ".join(f"w{pick.randrange(900)}" for _ in range(12)) + "." for _ in range(12)) for _ in range(12)]
    near = prose[0].replace(prose[0].split()[70], "changed", 1)
    texts = [*prose, prose[0], prose[1], near]
    # Ids are missing in most rows and shared by two different texts in others.
    ids = [None] * 8 + [3, 3, 4, 5] + [None, 7, None]
    rows = [(i, text, "en", "a", len(text)) for i, text in zip(ids, texts)]
    docs = spark.createDataFrame(rows, documents().schema)
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, ""), "stage")
        kept.append(docs.count())
    assert kept == [15, 13, 12, 12]
    assert docs.columns == documents().columns
    texts_left = Counter(r.text for r in docs.collect())
    assert max(texts_left.values()) == 1 and set(prose[1:]) < set(texts_left)


def test_own_columns_pass_all_stages(spark, documents):
    pick = random.Random(10)
    table = documents("\n".join(" ".join(f"w{pick.randrange(900)}" for _ in range(12)) + "." for _ in range(12)))
    own = {"n_words": -1, "kept": -2, "row_id": -3, "cleaned": -4}
    docs = table.withColumns({name: F.lit(value) for name, value in own.items()})
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, ""), "stage")
    assert docs.columns == columns and {name: docs.first()[name] for name in own} == own
