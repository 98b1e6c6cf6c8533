"""Language identification by fusing evidence after Bayes.

Four kinds of evidence speak for a language: the letters of the text, the
language that the page's markup declares, the suffix of its address, and what its
host usually publishes.  How far markup can be trusted, and the priors of suffixes
and hosts, are counted over all rows from what the texts alone say.  A host's prior
is smoothed towards that of its suffix and this towards that of all rows, so a
host with few pages says little.  A row never counts as evidence for itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm import tables

#: Labelled texts of each language that the letter model learns from at most.
LEARNED_FROM = 500
FEATURES = 1 << 15
#: Neighbouring groups of three letters share letters, so each counts for a third.
OVERLAP = 3
#: Rows that a suffix's or host's prior is worth before its own rows count.
SMOOTHING = 5.0

_TAG = re.compile(r"<(?:(script|style|nav)\b|(!--)|[^<>]*>)", re.IGNORECASE)
_PLAIN_TAG = re.compile(r"<[^<>]*>")
_CLOSING = {"!--": re.compile("-->")} | {name: re.compile(rf"</{name}\s*+>", re.IGNORECASE) for name in ("script", "style", "nav")}


def visible_text(html: str) -> str:
    """The text of a page without tags, scripts, styles, navigation and comments.

    An element that is never closed hides only its tag.
    """
    shown, at, search = [], 0, 0
    unclosed = set()
    while tag := _TAG.search(html, search):
        name = (tag[1] or tag[2] or "").lower()
        end = None
        if name and name not in unclosed:
            end = _CLOSING[name].search(html, tag.end())
            if end is None:
                unclosed.add(name)
        end = end or (_PLAIN_TAG.match(html, tag.start()) if name else tag)
        if end is None:
            search = tag.end()
            continue
        shown.append(html[at:tag.start()])
        at = search = end.end()
    return " ".join([*shown, html[at:]])


def _groups(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of all groups of three bytes; digits and white space count as one letter."""
    plain = [re.sub(r"[\W\d_]+", " ", text.lower()).encode() + b"  " for text in texts]
    data = np.frombuffer(b"".join(plain), dtype=np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(plain)), [len(p) for p in plain])
    mixed = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    inside = owner[:-2] == owner[2:]
    return owner[:-2][inside], ((mixed ^ (mixed >> np.uint32(15))) % np.uint32(FEATURES))[inside]


class LetterModel:
    """How likely each language is to write a group of letters."""

    def __init__(self, texts: list[tuple[str, str]]) -> None:
        self.languages = sorted({language for language, _ in texts})
        counts = np.ones((len(self.languages), FEATURES), dtype=np.float64) * 0.1
        for place, language in enumerate(self.languages):
            _, features = _groups([text for own, text in texts if own == language])
            counts[place] += np.bincount(features, minlength=FEATURES)
        self.likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

    def score(self, texts: list[str]) -> np.ndarray:
        """The log likelihood of each text in each language, less that of the best one."""
        owner, features = _groups(texts)
        if not self.languages:
            return np.zeros((len(texts), 0))
        found = np.stack([np.bincount(owner, weights=row[features], minlength=len(texts)) for row in self.likelihoods], axis=1)
        return (found - found.max(axis=1, keepdims=True)) / OVERLAP


def learn(labelled: DataFrame) -> LetterModel:
    """Fit the letter model to about ``LEARNED_FROM`` texts at most, by a hash, of each ``lang``."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    texts = usable.join(F.broadcast(sizes), "lang").where(chance * F.col("n") < LEARNED_FROM)  # a row for each language
    return LetterModel([(r.lang, r.text) for r in texts.select("lang", "text").toLocalIterator()])


def identify(rows: DataFrame, model: LetterModel) -> DataFrame:
    """Add ``language`` and ``confidence`` to rows with ``text``, ``html`` and ``url``, which are dropped.

    A row's text is ``text`` or else what its ``html`` shows, as a whole.  Missing evidence of any kind counts
    for nothing: a row without text, markup or address gets the most frequent language with the confidence that
    this has.  Repeated rows are evidence for each other.  If the model knows no language, both columns are null.
    Other columns pass unchanged; given ones named like a new one are replaced.
    """
    names = model.languages
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(model)
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    kept = [c for c in rows.columns if c not in {"text", "html", "url", "language", "confidence"}]
    given = rows.select("text", "html", *kept, F.when(host != "", host).alias("_host"), F.when(declared != "", declared).alias("_declared"))
    schema = given.drop("text", "html").schema.add("_letters", T.ArrayType(T.DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for column in (0, 1):  # rows with a text, then those with a page only
                chosen = whole.filter(pc.is_null(whole.column(0)) if column else pc.is_valid(whole.column(0)))
                for batch in tables.slices(iter([chosen]), column, 2_000_000):
                    texts = [value or "" for value in batch.column(column).to_pylist()]
                    found = shared.value.score([visible_text(t) for t in texts] if column else texts)
                    ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                    letters = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
                    yield pa.RecordBatch.from_arrays([*batch.columns[2:], letters], names=schema.names)

    scored = tables.stored(given.mapInArrow(run, schema), "language-letters")
    likely = F.transform("_letters", F.exp)
    scored = scored.withColumns({"_likely": likely, "_suffix": F.substring_index("_host", ".", -1)})
    scored = scored.withColumn("_alone", F.transform("_likely", lambda v: v / _total(F.col("_likely"))))

    def counted(by: str, name: str) -> DataFrame:
        """By the values of a column, the sum of each language's chances, without those that are next to nothing."""
        parts = scored.where(F.col(by).isNotNull()).select(by, F.posexplode("_alone").alias("place", "chance")).where("chance > 1e-9")
        sums = parts.groupBy(by, "place").agg(F.sum("chance").alias("chance"))
        return sums.groupBy(by).agg(F.map_from_entries(F.collect_list(F.struct("place", "chance"))).alias(name))

    sums = dict(scored.select(F.posexplode("_alone").alias("place", "chance")).groupBy("place").agg(F.sum("chance")).collect())
    rows_in_all = sum(sums.values())
    base = F.array(*(F.lit((sums.get(i, 0.0) + 1) / (rows_in_all + len(names))) for i in range(len(names)))).cast("array<double>")
    joined = scored.join(counted("_suffix", "_of_suffix"), "_suffix", "left").join(counted("_host", "_of_host"), "_host", "left")
    joined = joined.join(counted("_declared", "_of_declared"), "_declared", "left").withColumn("_base", base)

    # The share of each language among the other rows of a group, smoothed towards another prior.  What the markup
    # declares speaks for a language as far as rows that declare it differ from all rows.
    for name, group, smoothed in (("_by_suffix", "_of_suffix", "_base"), ("_by_host", "_of_host", "_by_suffix"), ("_by_markup", "_of_declared", "_base")):
        others = F.transform("_alone", lambda own, i: F.greatest(F.coalesce(F.try_element_at(group, i) - own, F.lit(0.0)), F.lit(0.0)))
        joined = joined.withColumn("_others", others).withColumn("_size", _total(F.col("_others")))
        share = F.zip_with("_others", smoothed, lambda n, b: (n + SMOOTHING * b) / (F.col("_size") + SMOOTHING))
        joined = joined.withColumn(name, share)
    weight = F.transform("_likely", lambda v, i: v * F.get("_by_host", i) * F.get("_by_markup", i) / F.get("_base", i))
    joined = joined.withColumn("_weights", weight)
    best = F.array_max(F.transform("_weights", lambda w, i: F.struct(w.alias("weight"), (-i).alias("place"))))
    language = F.get(F.array(*map(F.lit, names)).cast("array<string>"), -best["place"])
    return joined.select(*kept, language.alias("language"), (best["weight"] / _total(F.col("_weights"))).alias("confidence"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def identify_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and every web page; a row has either a ``doc_id`` or a ``page_id``."""
    documents = tables.read(spark, folder, "documents")
    pages = tables.read(spark, folder, "pages").select("page_id", "url", "html")
    corpus = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).unionByName(pages, allowMissingColumns=True)
    return identify(corpus, learn(documents))
