"""Pack documents into token sequences, neighbours on a space-filling curve together.

Each document becomes token ids and an end mark. Its ids are counted into a
small hashed vector, the vector is projected to a few dimensions, and the
projection's place on a Hilbert curve orders the corpus: documents that use
similar tokens become neighbours. The ordered ids form one stream, cut every
``length`` ids, so only the last sequence has padding.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseport.llm.batches import Remembered, map_slices
from caseport.session import stage

#: Ranks of a byte-level vocabulary, its splitting pattern and its one special token.
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_ID = 1
HASHED_DIMENSIONS = 64
CURVE_DIMENSIONS = 3
CURVE_BITS = 14
#: Bits below the curve key that spread equal keys (copies of one text) over tasks.
TIE_BITS = 16


class SpacedTokens(Remembered):
    """Token ids of space-led text parts as little-endian 16-bit bytes.

    No token crosses from other characters into a space, so the parts between
    single spaces are encoded on their own. Texts in which white space meets a
    separating space, where tokens join white space, are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if len(ranks) + len(SPECIAL_TOKENS) > 1 << 16:
            raise ValueError(f"{path} has ids beyond 16 bits")
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self.led_by_space = {""}

    def whole(self, text: str) -> bytes:
        special = any(token in text for token in SPECIAL_TOKENS)
        ids = self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)
        return array("H", ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        if part[:1].isspace():
            self.led_by_space.add(part)
        ids = self.whole(" " + part)
        self.keep(part, ids)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, without the end mark."""
        first, *parts = text.split(" ")
        if self.full():
            self.led_by_space = {""}
        ids = b"".join(map(self.__getitem__, parts))
        return self.whole(first) + ids if self.led_by_space.isdisjoint(parts) else self.whole(text)


@functools.lru_cache(maxsize=1)
def spaced_tokens(path: str) -> SpacedTokens:
    return SpacedTokens(path)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of integer points (one row each, coordinates of ``bits`` bits) on the Hilbert curve.

    Walks the cube from its largest halves to its smallest, undoing at each
    level the reflections and swaps that turn the curve inside a sub-cube.
    """
    axes = [column.astype(np.int64) for column in points.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swapped)
            axes[axis] = axes[axis] ^ swapped
    for axis in range(1, len(axes)):
        axes[axis] = axes[axis] ^ axes[axis - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flips) >> level) & 1)
    return index


def curve_keys(token_ids: list[np.ndarray]) -> np.ndarray:
    """Curve place of each document's hashed token counts."""
    generator = np.random.default_rng(7)
    slots = generator.integers(0, HASHED_DIMENSIONS, 1 << 16)
    directions = generator.standard_normal((HASHED_DIMENSIONS, CURVE_DIMENSIONS))
    counts = np.array([np.bincount(slots[ids], minlength=HASHED_DIMENSIONS) for ids in token_ids], np.float64)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    places = 1 / (1 + np.exp(-2 * counts @ directions))
    return hilbert_index((places * ((1 << CURVE_BITS) - 1)).astype(np.int64), CURVE_BITS)


def tokenize(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, token ids with the end mark (16-bit little-endian bytes) and the key that orders documents."""

    def encode(batch: pa.RecordBatch) -> dict:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        tokens = spaced_tokens(path)
        ids = [tokens.encode(text or "") + END_ID.to_bytes(2, "little") for text in batch["text"].to_pylist()]
        ties = np.array([hash(own) for own in batch["doc_id"].to_pylist()], np.int64) * 0x9E3779B1 + np.arange(len(ids))
        keys = curve_keys([np.frombuffer(own, "<u2") for own in ids])
        return {"doc_id": batch["doc_id"], "ids": ids, "place": (keys << TIE_BITS) | (ties & ((1 << TIE_BITS) - 1))}

    return map_slices(documents.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids binary, place long")


def pack_documents(documents: DataFrame, length: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Pack ``documents`` (``doc_id``, ``text``) into sequences of ``length`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and its ``ids`` as 16-bit little-endian bytes. Every id lies in
    one piece. Null and empty texts are a lone end mark; repeated rows and rows
    without an id are packed like any other; an empty table gives no pieces;
    other columns are ignored.
    """
    spark = documents.sparkSession
    tokens = stage(tokenize(documents, tokenizer), "tokens")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = tokens.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    bounds = sorted(set(map(int, bounds)))
    part = F.lit(0) if not bounds else F.size(F.filter(F.lit(bounds), lambda bound: bound <= F.col("place")))
    tokens = tokens.select("doc_id", "ids", "place", part.alias("part"), (F.octet_length("ids") / 2).cast("long").alias("doc_tokens"))

    # One row per range, at most four per shuffle partition: the ids before each range.
    totals = {row.part: row.total for row in tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total")).collect()}
    before, reached = [], 0
    for own in range(len(bounds) + 1):
        before.append(reached)
        reached += totals.get(own, 0)
    along = Window.partitionBy("part").orderBy("place", "doc_id", "doc_tokens").rowsBetween(Window.unboundedPreceding, 0)
    placed = tokens.withColumn("first", F.sum("doc_tokens").over(along) - F.col("doc_tokens") + F.lit(before)[F.col("part")])

    first, tokens_of = F.col("first"), F.col("doc_tokens")

    def piece(sequence_id: Column) -> Column:
        begin = F.greatest(first, sequence_id * length)
        size = F.least(first + tokens_of, (sequence_id + 1) * length) - begin
        ids = F.substring("ids", ((begin - first) * 2 + 1).cast("int"), (size * 2).cast("int"))
        return F.struct((begin - first).alias("start"), size.alias("length"), tokens_of.alias("doc_tokens"),
                        sequence_id.alias("sequence_id"), (begin - sequence_id * length).alias("offset"), ids.alias("ids"))

    sequences = F.sequence(F.floor(first / length), F.floor((first + tokens_of - 1) / length))
    return placed.select("doc_id", F.inline(F.transform(sequences, piece)))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with ``ids_crc32``, the CRC-32 of their ids as unsigned 32-bit little-endian numbers, in place of the ids."""
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]

    def digest(batch: pa.RecordBatch) -> dict:
        crc = [zlib.crc32(np.frombuffer(ids, "<u2").astype("<u4")) for ids in batch["ids"].to_pylist()]
        return {name: batch[name] for name in columns} | {"ids_crc32": crc}

    schema = ", ".join(f"{name} long" for name in [*columns, "ids_crc32"])
    return map_slices(pieces.select(*columns, "ids"), digest, schema, rows=4096)
