"""Encode texts as subword pieces and decode them: the best-scored split, found over a trie.

The pieces lie in a double-array trie. A text is cut before its spaces, which no
piece crosses, and long parts also between characters that no piece has side by
side. The split with the highest sum of log scores is found for all distinct
parts at once, one character after another (Viterbi). Characters without a piece
become their UTF-8 bytes. Spaces are written as a marker in
pieces; a marker in the text itself is encoded as bytes, so decoding gives back
every text exactly.
"""

from __future__ import annotations

import functools
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseport.llm.batches import Remembered, map_slices

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
#: Spaces, then other characters: no piece has a space after another character.
PART = re.compile(" *[^ ]+| +")
#: Parts longer than this many characters are cut where no piece can lie across.
LONG_PART = 32
#: How far below the lowest piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0


@dataclass
class Pieces:
    """Pieces by id, their log scores, and the ids of the 256 byte pieces."""

    texts: list[str]
    scores: np.ndarray
    normal: np.ndarray
    byte_ids: np.ndarray


def load_pieces(path: str) -> Pieces:
    """Read a vocabulary with byte fallback.

    Merge vocabularies hold ranks instead of log scores. These become the log
    of the share that Zipf's law gives to the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(own) for own in ids])
    if scores.min() < -1000:
        scores = -np.log(2 - scores) - np.log(np.log(len(scores)))
    texts = [model.id_to_piece(own) for own in ids]
    special = np.array([model.is_byte(own) or model.is_control(own) or model.is_unknown(own) or model.is_unused(own) for own in ids])
    return Pieces(texts, scores, ~special, np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]))


class Trie:
    """Double-array trie: the child of ``node`` by ``code`` is ``base[node] + code``, if ``check`` there is ``node``."""

    def __init__(self, words: dict[str, int]):
        self.codes = {char: code for code, char in enumerate(sorted({char for word in words for char in word}), 1)}
        size = 4 * sum(map(len, words)) + 2 * len(self.codes) + 2
        self.base, self.check, self.value = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1)
        self.longest = max(map(len, words), default=0)
        self.check[0], free = 0, 1
        waiting = [(0, sorted((tuple(map(self.codes.__getitem__, word)), own) for word, own in words.items()), 0)]
        while waiting:
            node, entries, depth = waiting.pop()
            if len(entries[0][0]) == depth:
                self.value[node] = entries.pop(0)[1]
            groups: dict[int, list] = {}
            for entry in entries:
                groups.setdefault(entry[0][depth], []).append(entry)
            if not groups:
                continue
            own = np.fromiter(groups, np.int64, len(groups))
            base = max(free - int(own[0]), 0)
            while (self.check[base + own] >= 0).any():
                base += 1
            while self.check[free] >= 0:
                free += 1
            self.base[node], self.check[base + own] = base, node
            waiting += ((base + code, below, depth + 1) for code, below in groups.items())


class Encoder(Remembered):
    """Ids of text parts as 32-bit little-endian bytes."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces
        words = {text.replace(MARKER, " "): own for own, text in enumerate(pieces.texts) if pieces.normal[own] and text}
        if any(" " in word.lstrip(" ") for word in words):
            raise ValueError("a piece has a space after another character")
        self.trie = Trie(words)
        self.inside = np.unique([self.pair_code(*map(self.trie.codes.get, word[at:at + 2])) for word in words for at in range(len(word) - 1)])
        self.unknown = pieces.scores[pieces.normal].min() - UNKNOWN_PENALTY

    @staticmethod
    def pair_code(one, other):
        return one << 32 | other

    def shorter(self, part: str) -> list[str]:
        """``part`` cut between all characters that stand next to each other in no piece, so its best split stays the same."""
        if len(part) <= LONG_PART:
            return [part]
        chars = np.fromiter((self.trie.codes.get(char, 0) for char in part), np.int64, len(part))
        cuts = [0, *(np.flatnonzero(~np.isin(self.pair_code(chars[:-1], chars[1:]), self.inside)) + 1).tolist(), len(part)]
        return [part[start:end] for start, end in zip(cuts, cuts[1:])]

    def split(self, parts: list[str]) -> list[bytes]:
        """The best split of each part, for all parts at once."""
        codes = self.trie.codes
        sizes = np.array([len(part) for part in parts], np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        chars = np.fromiter((codes.get(char, 0) for part in parts for char in part + "\0"), np.int64, sizes.sum() + len(parts))
        best = np.full(len(chars), -np.inf)
        step, piece = np.zeros(len(chars), np.int64), np.full(len(chars), -1)
        best[starts] = 0
        order = np.argsort(-sizes, kind="stable")
        longer = len(parts) - np.searchsorted(sizes[order][::-1], np.arange(sizes.max(initial=0)), side="right")
        for at, count in enumerate(longer):
            here = starts[order[:count]] + at
            ends, score = starts[order[:count]] + sizes[order[:count]], best[here]
            origin, node, place = np.arange(count), np.zeros(count, np.int64), here
            single = np.zeros(count, bool)
            for depth in range(1, self.trie.longest + 1):
                child = self.trie.base[node] + chars[place]
                going = (chars[place] > 0) & (place < ends[origin])
                going &= self.trie.check[np.where(going, child, 0)] == node
                going &= child > 0
                origin, node, place = origin[going], child[going], place[going] + 1
                if not len(origin):
                    break
                value = self.trie.value[node]
                whole = value >= 0
                if depth == 1:
                    single[origin[whole]] = True
                total = score[origin[whole]] + self.pieces.scores[value[whole]]
                self.improve(best, step, piece, place[whole], total, depth, value[whole])
            other = np.flatnonzero(~single)
            self.improve(best, step, piece, here[other] + 1, score[other] + self.unknown, 1, np.full(len(other), -1))
        return [self.trace(part, start, step, piece) for part, start in zip(parts, starts.tolist(), strict=True)]

    @staticmethod
    def improve(best, step, piece, place, total, size, value) -> None:
        better = total > best[place]
        place = place[better]
        best[place], step[place], piece[place] = total[better], size, value[better]

    def trace(self, part: str, start: int, step: np.ndarray, piece: np.ndarray) -> bytes:
        ids, at = [], len(part)
        while at:
            if piece[start + at] >= 0:
                ids.append(piece[start + at])
            else:
                ids += self.pieces.byte_ids[list(part[at - 1].encode("utf-8", "surrogatepass"))][::-1].tolist()
            at -= int(step[start + at])
        return np.array(ids[::-1], "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """A space is put before each text that is not empty, as before any other word."""
        parts = [[short for part in PART.findall(" " + text) for short in self.shorter(part)] if text else [] for text in texts]
        new = list({part for own in parts for part in own if part not in self})
        for part, ids in zip(new, self.split(new), strict=True):
            self.keep(part, ids)
        encoded = [b"".join(map(self.__getitem__, own)) for own in parts]
        self.full()
        return encoded


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(load_pieces(path))


@functools.lru_cache(maxsize=1)
def piece_bytes(path: str) -> list[bytes]:
    """What each id adds to a decoded text; control pieces add nothing."""
    pieces = load_pieces(path)
    found = [text.replace(MARKER, " ").encode() if normal else b"" for text, normal in zip(pieces.texts, pieces.normal, strict=True)]
    for byte, own in enumerate(pieces.byte_ids):
        found[own] = bytes([byte])
    return found


def model_path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and the piece ``ids`` of every whole text (32-bit little-endian bytes).

    Null and empty texts have no ids. Rows that repeat an id or have none are
    encoded like any other; an empty table gives no rows; other columns are
    ignored.
    """

    def encode(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "ids": encoder(model_path(model)).encode([text or "" for text in batch["text"].to_pylist()])}

    return map_slices(documents.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for; null ids are an empty text."""

    def decode(batch: pa.RecordBatch) -> dict:
        parts = piece_bytes(model_path(model))
        texts = [b"".join(map(parts.__getitem__, np.frombuffer(ids or b"", "<i4").tolist()))[1:] for ids in batch["ids"].to_pylist()]
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": [text.decode("utf-8", "replace") for text in texts]}

    return map_slices(encoded.select("doc_id", "ids"), decode, "doc_id long, ids binary, text string")
