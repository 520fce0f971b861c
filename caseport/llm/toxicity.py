"""Toxicity scores: logistic regression over hashed word n-grams, trained by FTRL-proximal.

A document's features are its words, the beginnings of its words (so inflected
forms of one root count together), pairs of neighbouring words and pairs with
one word between. Every coordinate has its own learning rate, and the L1 term
leaves few weights other than zero, which every task then gets.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseport.llm.batches import Remembered, map_slices, mix

WORD = re.compile(r"[^\W_]+")
SLOT_BITS = 22
STEMS = (4, 6)


@dataclass(frozen=True)
class Training:
    """FTRL-proximal settings; at most ``sample`` labelled rows are used."""

    sample: int = 20_000
    passes: int = 5
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0


class WordSlots(Remembered):
    """Number of each word, with the slots of the word and of its beginnings in ``slots``."""

    def __init__(self):
        super().__init__()
        self.slots = np.zeros((1024, 1 + len(STEMS)), np.uint64)

    def __missing__(self, word: str) -> int:
        number = len(self)
        self.keep(word, number)
        if number == len(self.slots):
            self.slots = np.concatenate([self.slots, np.zeros_like(self.slots)])
        forms = [word, *(f"{size}:{word[:size]}" for size in STEMS)]
        self.slots[number] = [xxhash.xxh64_intdigest(form.encode("utf-8", "surrogatepass")) for form in forms]
        return number


WORD_SLOTS = WordSlots()


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Row number and slot of every feature of every text, with repeats."""
    WORD_SLOTS.full()
    words = [WORD.findall((text or "").lower()) for text in texts]
    rows = np.repeat(np.arange(len(texts)), [len(own) for own in words])
    numbers = np.fromiter((WORD_SLOTS[word] for own in words for word in own), np.int64, len(rows))
    own = WORD_SLOTS.slots[numbers]
    found = [(rows, own[:, form]) for form in range(own.shape[1])]
    for distance in (1, 2):
        together = rows[distance:] == rows[:-distance]
        pairs = mix(own[:-distance, 0] * np.uint64(2 * distance + 1) + own[distance:, 0])
        found.append((rows[distance:][together], pairs[together]))
    return np.concatenate([row for row, _ in found]), np.concatenate([slot for _, slot in found]) >> np.uint64(64 - SLOT_BITS)


def probability(total: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(examples: list[tuple[np.ndarray, int]], how: Training) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights other than zero; each example is its distinct slots and its label."""
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)

    def weights(slots: np.ndarray) -> np.ndarray:
        rate = (how.beta + np.sqrt(n[slots])) / how.alpha + how.l2
        return np.where(np.abs(z[slots]) > how.l1, (np.sign(z[slots]) * how.l1 - z[slots]) / rate, 0)

    for _ in range(how.passes):
        for slots, label in examples:
            now = weights(slots)
            gradient = probability(now.sum()) - label
            rates = (np.sqrt(n[slots] + gradient**2) - np.sqrt(n[slots])) / how.alpha
            z[slots] += gradient - rates * now
            n[slots] += gradient**2
    slots = np.flatnonzero(np.abs(z) > how.l1)
    return slots, weights(slots)


def learn(documents: DataFrame, labels: DataFrame, how: Training = Training()) -> tuple[np.ndarray, np.ndarray]:
    """Fit on ``labels`` (``doc_id``, ``toxic``); returns the slots and weights other than zero.

    The sample is chosen and ordered by the hash of the id, so it does not
    depend on how the tables are split. Slot 0 is in every document.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(how.sample))

    def describe(batch: pa.RecordBatch) -> dict:
        rows, slots = features(batch["text"].to_pylist())
        distinct = np.unique((rows.astype(np.uint64) << np.uint64(SLOT_BITS)) | slots)
        ends = np.searchsorted(distinct >> np.uint64(SLOT_BITS), np.arange(1, batch.num_rows))
        own = np.split((distinct & np.uint64((1 << SLOT_BITS) - 1)).astype(np.uint32), ends)
        return {"doc_id": batch["doc_id"], "label": batch["label"], "slots": [slots.tobytes() for slots in own]}

    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    described = map_slices(labelled, describe, "doc_id long, label int, slots binary")

    def fit(batches):
        rows = [row for batch in batches for row in zip(batch["slots"].to_pylist(), batch["label"].to_pylist(), strict=True)]
        examples = [(np.union1d(np.frombuffer(slots, np.uint32), [0]).astype(np.int64), label) for slots, label in rows]
        slots, weights = train(examples, how)
        yield pa.RecordBatch.from_pydict({"slot": slots, "weight": weights})

    # One task, which the sample's bound keeps small.
    ordered = described.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "label", "slots")
    model = ordered.mapInArrow(fit, "slot long, weight double").toPandas()
    return model["slot"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def score(documents: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every whole text.

    Null and empty texts get the score of a text without features. Rows that
    repeat an id or have none are scored by their own text; an empty table gives
    no rows; other columns are ignored.
    """

    def run(batches):
        slots, weights = model
        table = np.zeros(1 << SLOT_BITS)
        table[slots] = weights
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows, found = features(part["text"].to_pylist())
                weighted = (table[found] != 0) & (found != 0)
                distinct = np.unique((rows[weighted].astype(np.uint64) << np.uint64(SLOT_BITS)) | found[weighted])
                total = np.bincount((distinct >> np.uint64(SLOT_BITS)).astype(np.int64),
                                    table[(distinct & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)], part.num_rows)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "score": probability(total + table[0])})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
