"""Align the tokens of two tokenizers over a corpus, each distinct text once.

Both tokenizers cut the same bytes. Where both have an end, the text falls into
groups of tokens that cover the same bytes; where the byte ranges of two tokens
overlap, they are linked. Texts are gathered in blocks. A block lists its
distinct token pairs once, so that counting pairs over the corpus, and telling
each block their counts, moves far fewer rows than there are links.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseport.llm.packing import SPLIT_PATTERN, TOKENIZER_FILE
from caseport.llm.pieces import MARKER, MODEL_FILE
from caseport.session import stage, staged_by

#: Bytes of text whose token pairs are listed together.
BLOCK_BYTES = 4 << 20
SLICE_ROWS = 256
#: Part of a pair's code that holds the id of the second tokenizer.
PAIR_BITS = 32
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK = (f"block binary, text_keys array<binary>, {', '.join(f'{name} array<long>' for name in MEASURES)}, groups_sha256 array<string>, "
         "links binary, pairs array<long>, weights array<long>")
ALIGNED = f"text_key binary, {', '.join(f'{name} long' for name in MEASURES)}, n_best long, count_sum long, groups_sha256 string"


class Tokenizer:
    """Token ids of texts led by a space, the bytes of each id, and each id as decimal text before three separators."""

    def __init__(self, pieces: list[bytes], separators: str):
        self.pieces = pieces
        self.sizes = np.array([len(piece) for piece in pieces])
        self.written = [f"{own}{separator}" for separator in separators for own in range(len(pieces))]


class ByteTokenizer(Tokenizer):
    """A byte-level vocabulary, read from its ranks; special tokens in texts are plain text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        super().__init__(sorted(ranks, key=ranks.get), ",|")
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer(Tokenizer):
    """A vocabulary of pieces with byte fallback; it puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        texts = [self.model.id_to_piece(own) for own in ids]
        super().__init__([bytes([int(text[3:5], 16)]) if self.model.is_byte(own) else text.replace(MARKER, " ").encode()
                          for own, text in zip(ids, texts, strict=True)], ",;")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@functools.lru_cache(maxsize=1)
def load_tokenizers(folder: str | None) -> tuple[ByteTokenizer, PieceTokenizer]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return ByteTokenizer(os.path.join(folder, TOKENIZER_FILE)), PieceTokenizer(os.path.join(folder, MODEL_FILE))


def spelled(tokenizer: Tokenizer, ids: list[int]) -> bytes:
    return b"".join(map(tokenizer.pieces.__getitem__, ids))


def align(texts: list[str], first: ByteTokenizer, second: PieceTokenizer) -> tuple[dict[str, np.ndarray | list], np.ndarray]:
    """Measures of each text, and the codes of all linked pairs, one text after the other.

    All texts are aligned in one go, as if they followed each other: both
    tokenizers have an end where a text ends. Empty texts, and those that the
    tokens don't spell exactly, count as without tokens.
    """
    tokens = []
    for text, a, b in zip(texts, first.encode(texts), second.encode(texts), strict=True):
        whole = (" " + text).encode()
        tokens.append((a, b) if text and spelled(first, a) == whole and spelled(second, b) == whole else ((), ()))
    n_a, n_b = (np.array([len(own[side]) for own in tokens], np.int64) for side in (0, 1))
    a, b = (np.fromiter(chain.from_iterable(own[side] for own in tokens), np.int64) for side in (0, 1))
    ends_a, ends_b = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
    ends = np.union1d(ends_a, ends_b)
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    linked = a[np.searchsorted(ends_a, ends)] << PAIR_BITS | b[np.searchsorted(ends_b, ends)]

    # The ids as text: those of a group's first side, then those of its second, each before its separator.
    last_a, last_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    codes = np.empty(len(a) + len(b), np.int64)
    written_a, written_b = a.copy(), b + len(first.written)
    written_a[last_a] += len(first.pieces)
    written_b[last_b] += len(second.pieces)
    codes[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = written_a
    codes[np.arange(len(b)) + (last_a + 1)[group_b]] = written_b
    parts = list(map((first.written + second.written).__getitem__, codes.tolist()))
    text_ends = np.cumsum(n_a + n_b)
    digests = [hashlib.sha256("".join(parts[start:end])[:-1].encode()).hexdigest() if end > start else ""
               for start, end in zip((text_ends - n_a - n_b).tolist(), text_ends.tolist(), strict=True)]

    bytes_until = np.concatenate([[0], ends_a])[np.cumsum(n_a)]

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, bytes_until, side="right"), prepend=0)

    return {"n_a": n_a, "n_b": n_b, "n_groups": per_text(cuts), "n_links": per_text(ends), "groups_sha256": digests}, linked


def aligned_blocks(distinct: DataFrame, tokenizers: str | None, block_bytes: int) -> DataFrame:
    """Blocks of aligned texts, from ``text``, ``text_key`` and ``copies`` of each distinct text.

    ``links`` holds for every link the place of its pair in ``pairs``;
    ``weights`` are the pairs' links, times the copies of their texts.
    """
    schema = to_arrow_schema(StructType.fromDDL(BLOCK))

    def block(keys: list[bytes], copies: list[int], found: list[tuple[dict, np.ndarray]]) -> pa.RecordBatch:
        measures = {name: [value for own, _ in found for value in own[name]] for name in [*MEASURES, "groups_sha256"]}
        pairs, links = np.unique(np.concatenate([linked for _, linked in found]), return_inverse=True)
        weights = np.bincount(links, np.repeat(np.array(copies, np.float64), measures["n_links"]), len(pairs))
        row = measures | {"block": keys[0], "text_keys": keys, "links": links.astype("<u4").tobytes(), "pairs": pairs, "weights": weights.astype(np.int64)}
        return pa.RecordBatch.from_pydict({name: [value] for name, value in row.items()}, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = load_tokenizers(tokenizers)
        keys, copies, found, held = [], [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = part["text"].to_pylist()
                found.append(align(texts, first, second))
                keys += part["text_key"].to_pylist()
                copies += part["copies"].to_pylist()
                held += sum(map(len, texts))
                if held >= block_bytes:
                    yield block(keys, copies, found)
                    keys, copies, found, held = [], [], [], 0
        if keys:
            yield block(keys, copies, found)

    return distinct.mapInArrow(run, BLOCK)


def measured(blocks: DataFrame, known: DataFrame) -> DataFrame:
    """Measures of each text: those of its block, and sums over its links of what is ``known`` of their pairs."""
    schema = to_arrow_schema(StructType.fromDDL(ALIGNED))

    def measure(block: pa.Table, pairs: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        pairs = pairs.sort_by("pair")
        links = np.frombuffer(row["links"], "<u4")
        until = np.concatenate([[0], np.cumsum(row["n_links"])])

        def total(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values[links])])[until])

        sums = {"n_best": total(pairs["best"].to_numpy().astype(np.int64)), "count_sum": total(pairs["total"].to_numpy())}
        return pa.table({name: pa.array((row | sums | {"text_key": row["text_keys"]})[name], schema.field(name).type) for name in schema.names}, schema=schema)

    return blocks.drop("pairs", "weights").groupBy("block").cogroup(known.groupBy("holder")).applyInArrow(measure, ALIGNED)


def known_pairs(blocks: DataFrame) -> DataFrame:
    """Each ``pair`` of each block (``holder``): its ``total`` in the corpus, and whether it is the ``best`` of its second id."""
    pairs = blocks.select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("weights").alias("weight"))))
    totals = stage(pairs.groupBy("pair").agg(F.sum("weight").alias("total")), "pairs").withColumn("second", F.col("pair").bitwiseAND((1 << PAIR_BITS) - 1))
    highest = totals.groupBy("second").agg(F.max("total").alias("highest"))
    ranked = stage(totals.join(highest, "second").select("pair", "total", (F.col("total") == F.col("highest")).alias("best")), "pairs")
    return pairs.join(ranked, "pair").select(F.col("block").alias("holder"), "pair", "total", "best")


def align_tokenizers(documents: DataFrame, tokenizers: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align two tokenizers' tokens in the texts of ``documents`` (``doc_id``, ``text``).

    ``tokenizers`` is the folder with their files (default: ``TOKENIZER_DIR``).
    Returns a row per document: ``doc_id``; its tokens ``n_a`` and ``n_b``;
    ``n_groups`` that cover the same bytes; ``n_links`` between tokens that
    overlap; ``n_best`` of these whose pair is the most frequent in the corpus
    for its second id; ``count_sum`` of their pairs' frequencies; and
    ``groups_sha256`` of the groups as text. Equal texts are aligned once and
    count as often as they occur. Null and empty texts, and texts that the
    tokens don't spell exactly, have zeros and an empty digest. Rows without an
    id are treated alike, repeated rows get equal results, an empty table gives
    no rows, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    text_key = F.unhex(F.sha2("text", 256)).alias("text_key")
    distinct = texts.groupBy("text").agg(F.count("*").alias("copies")).select("text", text_key, "copies")
    # A block is as large as its texts, so it stays where it is written and only what is known of its pairs comes to it.
    with staged_by(aligned_blocks(distinct, tokenizers, block_bytes), "block", "blocks") as blocks:
        found = stage(measured(blocks, known_pairs(blocks)), "aligned")
    return texts.select("doc_id", text_key).join(found, "text_key").select("doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256")
