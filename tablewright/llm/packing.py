"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence fill whole sequences first. What is left is
placed by the sum-of-squares rule: a level array counts the open sequences of
every fill level, and a piece goes where the sum of the squared counts ends up
smallest. That keeps the levels varied, so later pieces find a gap that they
fill exactly. Sequences still open when a partition ends are merged, cutting
pieces where needed, so that at most one per partition is padded.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import configure, load

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Tokens per batch handed back to Spark.
BATCH_TOKENS = 1 << 18

# how byte-level vocabularies cut a text before they merge bytes
_BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                     r"|\s+(?!\S)|\s+")
# white space that runs on for longer overflows tiktoken's stack
_LONG_SPACE = re.compile(r"\s{50000}")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: visible
    ones stand for themselves, the others follow from code point 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def token_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from a text to its token ids, for a tokenizer file's content.

    Strings of special tokens are ordinary text. Plain byte-level BPE
    vocabularies, whose ids follow the order of their merges, are run by
    ``tiktoken``, which gives the same ids several times faster; all others, and
    texts with very long runs of white space, by ``tokenizers``.
    """
    @functools.cache
    def tokenizer():
        from tokenizers import Tokenizer

        made = Tokenizer.from_str(vocabulary)
        made.encode_special_tokens = True
        return made

    def encode(text: str) -> list[int]:
        return tokenizer().encode(text, add_special_tokens=False).ids

    spec = json.loads(vocabulary)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model.get("merges", [])]
    if (model.get("type") == "BPE" and not model.get("dropout") and not spec.get("normalizer")
            and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and merged == sorted(merged)):
        import tiktoken

        special = {t["content"] for t in spec.get("added_tokens", [])}
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items()
                 if token not in special}
        fast = tiktoken.Encoding("vocabulary", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
                                 special_tokens={}).encode_ordinary
        return lambda text: encode(text) if len(text) >= 50_000 and _LONG_SPACE.search(text) else fast(text)
    return encode


class LevelPacker:
    """Places pieces into sequences of ``size`` tokens.

    A piece is ``(document, start, ids)`` with ``ids`` a buffer of 4 bytes per
    token. ``add`` and ``finish`` return the sequences that are complete, each
    a list of pieces.
    """

    def __init__(self, size: int = SEQUENCE_TOKENS):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)  # open sequences of each fill level
        self.open: list[list[list]] = [[] for _ in range(size + 1)]

    def level_for(self, tokens: int) -> int:
        """The fill level (0 for a new sequence) that leaves the smallest sum
        of squared counts; of equal ones the fullest."""
        top = self.size - tokens
        before, after = self.counts[:top + 1], self.counts[tokens:]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1  # a new sequence takes none from a level
        change[top] = 1 - 2 * before[top]  # a full one is added to none
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return int(top - np.argmin(change[::-1]))

    def add(self, document, ids: bytes) -> Iterator[list]:
        view, whole = memoryview(ids), len(ids) // 4 // self.size * self.size
        for start in range(0, whole, self.size):
            yield [(document, start, view[4 * start:4 * (start + self.size)])]
        tokens = len(ids) // 4 - whole
        if not tokens:
            return
        level = self.level_for(tokens)
        sequence = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        sequence.append((document, whole, view[4 * whole:]))
        if level + tokens == self.size:
            yield sequence
        else:
            self.open[level + tokens].append(sequence)
            self.counts[level + tokens] += 1

    def finish(self) -> Iterator[list]:
        """Fills the gaps of the fullest open sequences with pieces of the
        emptiest ones; all but the last sequence end up full."""
        left = [(level, s) for level in range(self.size, 0, -1) for s in self.open[level]]
        level, sequence = 0, []
        while left or sequence:
            if not sequence:
                level, sequence = left.pop(0)
                continue
            if not left:
                yield sequence
                return
            other, pieces = left.pop()
            document, start, ids = pieces.pop()
            take = min(self.size - level, len(ids) // 4)
            sequence.append((document, start, ids[:4 * take]))
            level, other = level + take, other - take
            if 4 * take < len(ids):
                pieces.append((document, start + take, ids[4 * take:]))
            if pieces:
                left.append((other, pieces))
            if level == self.size:
                yield sequence
                level, sequence = 0, []


def pack_documents(documents: DataFrame, tokenizer_file: str, key: str = "doc_id",
                   text: str = "text", size: int = SEQUENCE_TOKENS,
                   end: int = END_OF_DOCUMENT) -> DataFrame:
    """Packs all texts into sequences of at most ``size`` tokens.

    Every text is encoded with the tokenizer in ``tokenizer_file`` and closed
    with the id ``end``; a missing text counts as empty. Each partition is
    packed as it is read, in one pass and without a shuffle. Returns a row per
    piece:

    * ``key``, ``start`` (the document's tokens before it), ``length`` and
      ``doc_tokens`` (all tokens of the document, the closing id included)
    * ``ids``: the token ids as little-endian unsigned 32-bit numbers
    * ``sequence_id`` and ``offset`` (the sequence's tokens before the piece)

    Other columns of ``documents`` are left out. Repeated keys are packed as
    separate documents.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    rows = documents.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"),
                            F.spark_partition_id().cast("long").alias("_part"))
    schema = (f"`{key}` {documents.schema[key].dataType.simpleString()}, start long, length long, "
              "doc_tokens long, ids binary, sequence_id long, offset long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = token_encoder(vocabulary.value), LevelPacker(size)
        made, ready, tokens, part, key_type = 0, [], 0, 0, pa.null()

        def batch() -> pa.RecordBatch:
            nonlocal made
            columns: list[list] = [[] for _ in range(7)]
            for sequence in ready:
                offset = 0
                for (name, total), start, ids in sequence:
                    values = (name, start, len(ids) // 4, total, bytes(ids), (part << 36) + made, offset)
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += len(ids) // 4
                made += 1
            kinds = [key_type, *[pa.int64()] * 3, pa.binary(), *[pa.int64()] * 2]
            names = [key, "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for rows in batches:
            key_type = rows.schema.field("_key").type
            part = rows.column("_part")[0].as_py() if rows.num_rows else part
            for name, words in zip(rows.column("_key").to_pylist(), rows.column("_text")):
                ids = encode(words.as_py())
                ids.append(end)
                ready += packer.add((name, len(ids)), np.asarray(ids, "<u4").tobytes())
                tokens += len(ids)
                if tokens >= BATCH_TOKENS:
                    yield batch()
                    ready, tokens = [], 0
        ready += packer.finish()
        if ready:
            yield batch()

    return rows.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens.

    ``tokenizer_dir`` (by default the folder that ``TOKENIZER_DIR`` names)
    holds ``byte_bpe_50k.json``. Returns the columns of ``pack_documents``
    with the ids' CRC-32 (``ids_crc32``) in place of the ids.
    """
    configure(spark)
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(load(spark, data_dir, "documents"), file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
