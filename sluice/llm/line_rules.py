"""Line-first cleaning: rules judge each line, then what is left judges the document.

Lines of site navigation, boilerplate and lines of symbols or shouting are
removed.  A document is rejected when it loses too much of its text this way,
or when it is too short or repeats itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluice.llm import tables

LEAST_WORDS = 50
#: Most per cent of the words that may stand in repeated windows of three words.
MOST_REPEATED = 50
#: A document loses no more than this share of its words with its lines.
MOST_LOST = 0.5
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = (".", "!", "?", "…", ":", ";", '"', "'", ")", "”", "»", "。", "！", "？", "।", "؟")
#: A line with fewer words and no sentence end is a menu entry or a heading.
FRAGMENT_WORDS = 4
BOILERPLATE = (
    "all rights reserved", "click here", "cookie policy", "enable javascript", "log in to", "powered by",
    "privacy policy", "sign up for", "skip to content", "subscribe to our", "terms of use", "terms of service",
)
_SPACE = " \t\n\x0b\x0c\r"


def keeps_line(line: str, n_words: int) -> bool:
    """Whether a line reads as running text."""
    symbols = sum(map(line.count, SYMBOLS))
    if symbols > 0.3 * n_words and symbols > 2:  # menus divided by bars, and words dressed up with symbols
        return False
    if n_words < FRAGMENT_WORDS and not line.rstrip().endswith(SENTENCE_ENDS):
        return False
    if n_words > 4 and line.count("!") > 0.5 * n_words:
        return False
    lowered = line.lower()
    return n_words > 30 or not any(phrase in lowered for phrase in BOILERPLATE)


def _repeated_words(words: list[bytes]) -> int:
    """The number of words that stand in a window of three words found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    repeated = covered = 0
    for place, window in enumerate(windows):
        if counts[window] > 1:
            repeated += place + 3 - max(covered, place)
            covered = place + 3
    return repeated


def judge(text: str) -> tuple:
    """The counts of a text, whether it fails the basic rules, whether it is kept, and its lines that stay."""
    words = text.encode().split()
    seen: set[str] = set()
    kept, kept_words, duplicates = [], 0, 0
    for line in text.split("\n"):
        n = len(line.encode().split())
        if not n:
            kept.append(line)
            continue
        duplicates += line in seen
        seen.add(line)
        if keeps_line(line, n):
            kept.append(line)
            kept_words += n
    repeated = _repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED * len(words)
    return (len(words), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, SYMBOLS)), duplicates, repeated,
            failed, not failed and kept_words >= (1 - MOST_LOST) * len(words), "\n".join(kept))


_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def clean_lines(documents: DataFrame) -> DataFrame:
    """Per row the given columns without ``text``, its counts, the verdict ``kept`` and the ``cleaned`` text.

    Words are divided by ASCII white space.  A null text has no words and is rejected, as an empty one is.
    ``n_chars`` and other columns pass unchanged; given columns named like a new one are dropped.  Every row is
    judged by itself, so repeated rows get the same verdict.
    """
    new = [c.split()[0] for c in _COUNTS.split(", ")] + ["cleaned"]
    kept = [c for c in documents.columns if c.lower() not in {"text", *new}]
    schema = documents.select(*kept).schema
    for field in (_COUNTS + ", cleaned string").split(", "):
        schema = schema.add(*field.split())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches, 0, 8_000_000):
            columns = zip(*(judge(text or "") for text in batch.column(0).to_pylist()))
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, columns, kinds)], names=schema.names)

    return documents.select("text", *kept).mapInArrow(run, schema)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the line rules to all documents."""
    return clean_lines(tables.read(spark, folder, "documents").select("doc_id", "text")).drop("cleaned")
