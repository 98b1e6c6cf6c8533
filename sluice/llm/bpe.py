"""Byte-level BPE encoding and decoding with DuckDB queries inside each partition.

A text is cut into words by the vocabulary's split pattern.  The distinct words
of a batch become rows of (word, position, token); a recursive query joins
neighbouring tokens to the merge table and contracts, in every word, the
leftmost pair of the lowest rank until no pair is left.  Long words are contracted in
parts, and the ends of neighbouring parts again until their tokens fit.  Decoding joins token
ids to their bytes and puts these together in order of position.

Nothing is shuffled: each partition is encoded where it is read, and a lost
partition is simply encoded again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Generator, Iterator
from functools import lru_cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm import tables

#: Cuts a text into the words that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as the split pattern's \s has it.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: No word of the split pattern reaches from another character into white space.
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

SLICE_BYTES = 2_000_000
#: Stretches of text whose ids a Python worker remembers; beyond it, it forgets the half met last, mostly rare ones.
REMEMBERED = 500_000
#: Longer words are contracted in parts of ``PART`` letters.
LONG_WORD, PART = 64, 24
#: Tokens on each side of a border between parts that are contracted again at first.
BORDER = 4
#: Rows of all steps that one query may make; a word of n letters makes n * n / 2 at most.
QUERY_ROWS = 2_000_000

#: From ``letters`` (word, pos, token): each step contracts one pair of every word.  A row knows the token
#: after it and its pair's rank and place in one number, so only the two rows beside a new token look it up.
CONTRACT_SQL = """
WITH RECURSIVE state AS (
    SELECT 0 AS step, a.word, a.pos, a.token, b.token AS following, (m.merged::BIGINT << 32) | a.pos AS pair
    FROM letters a
    LEFT JOIN letters b ON b.word = a.word AND b.pos = a.pos + 1
    LEFT JOIN merges m ON m.sides = (a.token::BIGINT << 32) | b.token
    UNION ALL
    (WITH lowest AS (
        SELECT l.word, l.merged, l.place, n.following AS beyond
        FROM (SELECT word, (min(pair) >> 32)::INT AS merged, (min(pair) & 4294967295)::INT AS place
              FROM state GROUP BY word HAVING min(pair) IS NOT NULL) l
        JOIN state n ON n.word = l.word AND n.pos = l.place + 1
    ), contracted AS (
        SELECT s.step + 1 AS step, s.word, s.pos - (s.pos > l.place)::INT AS pos,
               CASE WHEN s.pos = l.place THEN l.merged ELSE s.token END AS token,
               CASE s.pos WHEN l.place THEN l.beyond WHEN l.place - 1 THEN l.merged ELSE s.following END AS following,
               s.pair - (s.pos > l.place)::INT AS pair, s.pos BETWEEN l.place - 1 AND l.place AS changed
        FROM state s JOIN lowest l ON l.word = s.word
        WHERE s.pos <> l.place + 1
    )
    SELECT step, word, pos, token, following, CASE WHEN changed THEN (m.merged::BIGINT << 32) | pos ELSE pair END
    FROM contracted LEFT JOIN merges m ON m.sides = CASE WHEN changed THEN (token::BIGINT << 32) | following END)
)
SELECT word, token
FROM state JOIN (SELECT word, step FROM state GROUP BY word, step HAVING count(pair) = 0) USING (word, step)
ORDER BY word, pos
"""

#: From ``encoded`` (text, pos, token): each text's bytes as hexadecimal digits.
DECODE_SQL = """
SELECT text, string_agg(digits, '') AS digits
FROM (SELECT text, digits FROM encoded JOIN vocabulary USING (token) ORDER BY text, pos)
GROUP BY text
"""


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file (base64 token and rank on each line, at most some MB), read by Spark from any store."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


class Codec:
    """A vocabulary as DuckDB tables, and the ids of the stretches of text met last."""

    def __init__(self, rank_lines: bytes) -> None:
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_lines.splitlines() if line)}
        sides = [
            (self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        pairs = np.array(sides, dtype=np.int64).reshape(-1, 2)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        merges = pa.table({"sides": pairs[:, 0], "merged": pairs[:, 1].astype(np.int32)})
        vocabulary = pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "digits": [t.hex() for t in self.ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.bytes = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN)
        self.stretches: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    def _contract(self, words: list[bytes]) -> None:
        """Add the ids of words, as the bytes of 32-bit numbers, in queries of bounded size."""
        first = rows = 0
        for place, word in enumerate(words):
            if rows > QUERY_ROWS:
                self._query(words[first:place])
                first, rows = place, 0
            rows += len(word) ** 2 // 2 + 1
        if words:
            self._query(words[first:])

    def _query(self, words: list[bytes]) -> None:
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        letters = np.frombuffer(b"".join(words), dtype=np.uint8)
        self.db.register("letters", pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "pos": (np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32),
            "token": self.letters[letters],
        }))
        found = self.db.execute(CONTRACT_SQL).fetchnumpy()
        self.db.unregister("letters")
        ends = np.cumsum(np.bincount(found["word"], minlength=len(words))) * 4
        ids = found["token"].astype(np.int32).tobytes()
        self.words.update(zip(words, (ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))))

    def _ids(self, word: bytes) -> list[int]:
        return np.frombuffer(self.words[word], dtype=np.int32).tolist()

    def _joined(self, left: list[int], right: list[int]) -> Generator[bytes, list[int], list[int]]:
        """Join the tokens of two neighbouring parts; yields the texts whose ids it needs.

        Tokens are the encoding of their text exactly if each two neighbours are that of theirs.  So the
        tokens around the border are contracted again, and the result fits where it begins and ends with a token
        that was there before.
        """
        taken, width = 0, BORDER
        while taken < len(right):
            back, on = min(width, len(left)), min(width, len(right) - taken)
            found = yield b"".join([self.bytes[t] for t in left[-back:] + right[taken:taken + on]])
            if back < len(left) and found[0] != left[-back]:
                width *= 2
                continue
            left[-back:] = found
            taken += on
            if found[-1] == right[taken - 1]:
                break
        left.extend(right[taken:])
        return left

    def _join(self, pairs: list[tuple[list[int], list[int]]]) -> list[list[int]]:
        """Join many pairs of parts side by side, so that each query serves them all."""
        joins = [self._joined(*pair) for pair in pairs]
        waiting, done = {place: next(join) for place, join in enumerate(joins)}, {}
        while waiting:
            self._contract(list({text for text in waiting.values() if text not in self.words}))
            asked, waiting = waiting, {}
            for place, text in asked.items():
                try:
                    waiting[place] = joins[place].send(self._ids(text))
                except StopIteration as end:
                    done[place] = end.value
        return [done[place] for place in range(len(pairs))]

    def _learn_words(self, words: set[bytes]) -> None:
        """Add the ids of new words."""
        parts = {w: [w[i:i + PART] for i in range(0, len(w), PART)] for w in words if len(w) > LONG_WORD and w not in self.ranks}
        self.words.update((w, np.int32(self.ranks[w]).tobytes()) for w in words if w in self.ranks)
        short = {w for w in words if len(w) <= LONG_WORD}.union(*parts.values())
        self._contract([w for w in short if w not in self.words])
        found = {word: [self._ids(part) for part in cut] for word, cut in parts.items()}
        while found:
            joined = iter(self._join([(own[i], own[i + 1]) for own in found.values() for i in range(0, len(own) - 1, 2)]))
            found = {word: [next(joined) for _ in range(len(own) // 2)] + own[len(own) // 2 * 2:] for word, own in found.items()}
            self.words.update((word, np.array(own[0], np.int32).tobytes()) for word, own in found.items() if len(own) == 1)
            found = {word: own for word, own in found.items() if len(own) > 1}

    def _learn(self, stretches: set[str]) -> None:
        """Add the ids of new stretches of text; letters after at most one space are one word."""
        whole = {s: s.encode() for s in stretches if s.isalpha() or (s[0] == " " and s[1:].isalpha())}
        parts = {s: [w.encode() for w in self.split.findall(s)] for s in stretches.difference(whole)}
        self._learn_words(set(whole.values()).union(*parts.values()).difference(self.words))
        self.stretches.update(zip(whole, map(self.words.__getitem__, whole.values())))
        self.stretches.update((s, b"".join(map(self.words.__getitem__, found))) for s, found in parts.items())

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        stretches = [_STRETCH.findall(text or "") for text in texts]
        if max(len(self.stretches), len(self.words)) > REMEMBERED:
            self.stretches = dict(islice(self.stretches.items(), REMEMBERED // 2))
            self.words = dict(islice(self.words.items(), REMEMBERED // 2))
        self._learn(set().union(*stretches).difference(self.stretches))
        ids = [b"".join(map(self.stretches.__getitem__, found)) for found in stretches]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        tokens = ids.flatten()
        self.db.register("encoded", pa.table({
            "text": np.repeat(np.arange(len(ids), dtype=np.int32), sizes), "pos": np.arange(len(tokens)), "token": tokens,
        }))
        found = self.db.execute(DECODE_SQL).fetchall()
        self.db.unregister("encoded")
        texts = [b""] * len(ids)
        for text, digits in found:
            texts[text] = bytes.fromhex(digits)
        return texts


@lru_cache(maxsize=1)
def _codec(rank_lines: bytes) -> Codec:
    """One vocabulary for each Python worker, kept from task to task."""
    return Codec(rank_lines)


def encode(documents: DataFrame, ranks_path: str, decoded: str | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) of the whole ``text``, without special tokens.

    With ``decoded``, a binary column of that name holds the bytes that the ids decode to.  A null text
    counts as empty and has no ids.  All other columns pass unchanged; existing columns of the new names
    are replaced.  Every row is encoded by itself, so repeated rows and keys stay as they are.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    new = {"token_ids": T.ArrayType(T.IntegerType(), False)} | ({decoded: T.BinaryType()} if decoded else {})
    kept = [c for c in documents.columns if c.lower() not in {n.lower() for n in new}]
    schema = T.StructType([*documents.select(*kept).schema, *(T.StructField(n, t) for n, t in new.items())])
    at = next(i for i, c in enumerate(kept) if c.lower() == "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in tables.slices(batches, at, SLICE_BYTES):
            ids = codec.encode(batch.column(at).to_pylist())
            more = [pa.array(codec.decode(ids), pa.binary())] if decoded else []
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, *more], names=schema.names)

    return documents.select(*kept).mapInArrow(run, schema)


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of its tokens and digests of their ids and of the text they decode to."""
    encoded = encode(documents.select("doc_id", "text"), ranks_path, decoded="bytes")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the vocabulary in the tokenizer folder, and decode them again."""
    return token_digests(tables.read(spark, folder, "documents"), tables.tokenizer_file("byte_bpe_50k.tiktoken"))
