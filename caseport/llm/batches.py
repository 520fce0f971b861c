"""Helpers that the corpus operators share: reading, Arrow slices, words and their hashes."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(f"[^{WHITESPACE}]+")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_CASE = str.maketrans(UPPER, UPPER.lower())
#: What a worker remembers about words or parts of texts takes up at most about this many bytes.
CACHE_BYTES = 192 << 20
#: A table of this many ids (a few dozen bytes each) is small enough to send to every executor.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_slices(frame: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str | StructType, rows: int = 256) -> DataFrame:
    """Apply ``function`` to slices of at most ``rows`` rows, so that few long texts are Python objects at a time.

    ``function`` takes an Arrow batch and returns the output columns by name.
    """
    arrow = to_arrow_schema(schema if isinstance(schema, StructType) else StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_pydict(function(batch.slice(start, rows)), schema=arrow)

    return frame.mapInArrow(run, schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once even where ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    stripped = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE))
    return F.filter(F.split(stripped, f"[{WHITESPACE}]+"), lambda word: word != "")


def only_ids(frame: DataFrame, column: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``frame`` whose ``column`` is among ``ids`` (one column of that name), or is not, for ``left_anti``.

    The ids are counted first: few enough go to every executor, more are joined by a shuffle.
    """
    few = ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return frame.join(F.broadcast(ids) if few else ids, column, how)


class Remembered(dict):
    """Results by word or part of a text. They are counted in bytes, as a text without spaces is one long word."""

    held = 0

    def keep(self, text: str, value: object) -> None:
        self[text] = value
        self.held += sys.getsizeof(text) + sys.getsizeof(value) + 100

    def full(self) -> bool:
        """Whether it is time to forget everything; then all is forgotten."""
        if self.held < CACHE_BYTES:
            return False
        self.clear()
        self.held = 0
        return True


class WordHashes(Remembered):
    """64-bit hashes of words."""

    def __missing__(self, word: str) -> int:
        self.full()
        value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        self.keep(word, value)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of the splitmix generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
