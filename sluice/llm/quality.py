"""Text quality by pairwise ranking after Bradley and Terry.

In a pair of a good and a bad document the good one should win.  The model gives
each document a strength, a weighted sum of measures of its text, and learns the
weights by logistic loss on the differences within all pairs of labelled documents.
The strength that cuts off the share of bad documents among the labelled ones
becomes the threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm import tables

#: Ranges of strength.  All documents of a class in one range meet the other class at their mean strength.
BINS = 512
#: Newton steps at most; some ten are usual.
STEPS = 30
#: The score at which a document counts as good.
THRESHOLD = 0.7

_UPPER = bytes(range(65, 91))
_SYMBOLS = b"#$%&*+<=>@\\^_`{|}~"
_MEASURES = 13
#: The products of a document's measures with each other and with 1, each once.
_LEFT, _RIGHT = np.triu_indices(_MEASURES + 1)


def measures(text: str) -> list[float]:
    """Measures of a whole text, each from about 0 to 1."""
    data = text.encode()
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    share = lambda letters: (len(data) - len(data.translate(None, letters))) / size
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    return [
        min(1.0, np.log1p(len(words)) / 8),
        float(len(words) < 50),
        min(1.0, len(data) / n / 20),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        share(_UPPER),
        min(1.0, 10 * share(_SYMBOLS)),
        share(b"0123456789"),
        min(1.0, 10 * share(b"!?")),
        min(1.0, 10 * share(b".,;:")),
        1 - len(set(lines)) / max(1, len(lines)),
        sum(line.rstrip().endswith((".", "!", "?", '"')) for line in lines) / max(1, len(lines)),
    ]


def measured(documents: DataFrame) -> DataFrame:
    """Per row ``doc_id`` and the ``measures`` of its text; a frame without ``text`` has been measured before."""
    if "text" not in documents.columns:
        return documents
    rows = documents.select("text", "doc_id")
    schema = rows.drop("text").schema.add("measures", T.ArrayType(T.DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches, 0, 8_000_000):
            found = pa.array([measures(text or "") for text in batch.column(0).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], names=schema.names)

    return rows.mapInArrow(run, schema)


def _strength(weights: np.ndarray) -> Column:
    return F.aggregate(F.zip_with("measures", F.array(*map(F.lit, weights.tolist())), lambda m, w: m * w), F.lit(0.0), lambda a, b: a + b)


def _range(weights: np.ndarray) -> tuple[float, float]:
    """Bounds of all strengths, since measures lie between 0 and 1."""
    return float(np.minimum(weights, 0).sum()) - 1e-3, float(np.maximum(weights, 0).sum()) + 1e-3


def _binned(weights: np.ndarray):
    """Adds up the products of measures by class and range of strength."""
    low, high = _range(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * BINS, len(_LEFT)))
        for batch in batches:
            found = batch.column(1).flatten().to_numpy().reshape(-1, _MEASURES)
            place = ((found @ weights - low) / (high - low) * BINS).astype("int64") + BINS * batch.column(0).to_numpy()
            order = np.argsort(place, kind="stable")
            used, first = np.unique(place[order], return_index=True)
            found = np.column_stack([np.ones(len(found)), found])[order]
            # Whole multiples of a power of two add up to the same sum in any order.
            products = np.rint(found[:, _LEFT] * found[:, _RIGHT] * 2**20) / 2**20
            sums[used] += np.add.reduceat(products, first) if len(first) else 0
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, "int64"), *(pa.array(column) for column in sums[used].T)], ["place", *(f"s{i}" for i in range(len(_LEFT)))])

    return add


def _classes(labelled: DataFrame, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For bad and for good documents, by range of strength: their number, the sums of their measures and of the products."""
    names = [f"s{i}" for i in range(len(_LEFT))]
    parts = labelled.mapInArrow(_binned(weights), "place long, " + ", ".join(f"{name} double" for name in names))
    rows = np.array(parts.groupBy("place").agg(*map(F.sum, names)).orderBy("place").collect(), float).reshape(-1, len(_LEFT) + 1)
    products = np.empty((len(rows), _MEASURES + 1, _MEASURES + 1))
    products[:, _LEFT, _RIGHT] = products[:, _RIGHT, _LEFT] = rows[:, 1:]
    return [(p[:, 0, 0], p[:, 0, 1:], p[:, 1:, 1:]) for p in (products[rows[:, 0] < BINS], products[rows[:, 0] >= BINS])]


def fit(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """The weights and the threshold from rows of ``quality`` (0 or 1) and ``measures``.

    Each Newton step reads all rows.  Only sums by range of strength reach the driver, equally many for every corpus.
    """
    weights = np.zeros(_MEASURES)
    for _ in range(STEPS):
        (n_bad, bad, bad_products), (n_good, good, good_products) = _classes(labelled, weights)
        if not len(n_good) or not len(n_bad):
            return weights, 0.0 if len(n_good) else 1.0
        pairs = n_good.sum() * n_bad.sum()
        # The chance that the bad document wins, for each range of good and each of bad ones.
        upset = 1 / (1 + np.exp((good @ weights / n_good)[:, None] - bad @ weights / n_bad))
        doubt = upset * (1 - upset)
        # A small penalty keeps separable classes finite.
        slope = ((upset @ n_bad) @ good - (n_good @ upset) @ bad) / pairs - 1e-3 * weights
        across = good.T @ doubt @ bad
        within = np.tensordot(doubt @ n_bad, good_products, 1) + np.tensordot(n_good @ doubt, bad_products, 1)
        step = np.linalg.solve((within - across - across.T) / pairs + 1e-3 * np.eye(_MEASURES), slope)
        weights = weights + step
        if slope @ step < 1e-9:
            break
    return weights, _threshold(labelled, weights, int(n_bad.sum()))


def _threshold(labelled: DataFrame, weights: np.ndarray, n_below: int) -> float:
    """The strength that ``n_below`` rows stay under, or nearly so many where rows are equal, halfway between its neighbours."""
    strengths = labelled.select(_strength(weights).alias("strength"))
    low, high = _range(weights)
    for _ in range(4):  # each pass looks closer at the range where the number is reached
        width = (high - low) / BINS
        place = F.greatest(F.lit(0), F.least(F.lit(BINS + 1), F.floor((F.col("strength") - low) / width) + 1))
        counts = np.zeros(BINS + 2, "int64")
        for found, n in strengths.groupBy(place).count().collect():
            counts[found] = n
        under = np.cumsum(counts)
        found = int(np.searchsorted(under, n_below))
        low, high = low + (found - 1) * width, low + found * width
    cut = low if n_below - (under[found] - counts[found]) < under[found] - n_below else high
    beside = strengths.agg(F.max(F.when(F.col("strength") < cut, F.col("strength"))), F.min(F.when(F.col("strength") >= cut, F.col("strength")))).first()
    return float(np.mean([cut if value is None else value for value in beside]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learn(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit the model to all labelled documents that are not held out."""
    usable = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").where(~held_out())
    usable = usable.select("doc_id", F.col("quality").cast("long").alias("quality"))
    return fit(tables.stored(measured(documents).join(usable, "doc_id").select("quality", "measures"), "labelled"))


def score(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Per row ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The score is the chance that the document beats one at the threshold, moved so that the threshold lies at
    0.7.  It depends on the whole text alone: a null text scores as an empty one, equal texts score the same.
    """
    weights, cut = model
    odds = THRESHOLD / (1 - THRESHOLD)
    rows = measured(documents).withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(cut) - _strength(weights)) / F.lit(odds)))
    return rows.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labelled documents that are not held out, and score all documents."""
    documents = tables.stored(measured(tables.read(spark, folder, "documents")), "measures")
    return score(documents, learn(documents, tables.read(spark, folder, "labels")))
