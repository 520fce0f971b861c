"""Quality rules learned from labelled documents, as an ordered list of threshold conditions.

Text statistics become rates. Sequential covering grows one conjunction of
thresholds at a time on two thirds of the labelled rows, prunes it on the other
third, keeps it if it rejects nearly only bad documents, and goes on with the
rows that it leaves. The list is applied as one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseport.llm.batches import WHITESPACE, let, split_words
from caseport.session import stage

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations"]
#: Where thresholds are tried: finely at the ends, where bad documents lie.
QUANTILES = [0.01, 0.02, 0.05, 0.1, 0.25, 0.5, 0.7, 0.75, 0.8, 0.84, 0.88, 0.9, 0.92, 0.94, 0.96, 0.97, 0.98, 0.99, 0.995]


def repeated_words(words: Column) -> Column:
    """Number of words inside a window of three words that occurs twice or more, the first time included."""

    def count(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS)
        windows = F.transform(starts, lambda place: F.xxhash64(*(F.get(hashes, place + i) for i in range(WINDOW_WORDS))))
        return let(windows, lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(covered(own)))

    def covered(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda window, place: F.struct(window.alias("window"), place.alias("place"))))
        found = let(pairs, lambda own: F.filter(own, lambda pair, at: (
            pair["window"].eqNullSafe(F.get(own, at - 1)["window"]) | pair["window"].eqNullSafe(F.get(own, at + 1)["window"]))))
        places = F.array_sort(F.transform(found, lambda pair: pair["place"]))
        # Each window adds its words up to the start of the next one.
        return let(places, lambda own: F.aggregate(F.transform(own, lambda place, at: F.least(
            F.lit(WINDOW_WORDS), F.get(own, at + 1) - place)), F.lit(0), lambda total, new: total + new))

    return F.when(F.size(words) < WINDOW_WORDS, 0).otherwise(let(F.transform(words, lambda word: F.xxhash64(word)), count))


def text_statistics(text: Column) -> Column:
    """The ``STATISTICS`` of a text as a struct, with ``n_lines`` (lines with a word)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")

    def collect(words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")), "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)), "n_repeat_words": repeated_words(words),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")), "n_exclamations": F.regexp_count(text, F.lit("!")), "n_lines": F.size(lines)}
        return F.struct(*(value.cast("long").alias(name) for name, value in found.items()))

    return let(split_words(text), lambda words: let(lines, lambda own: collect(words, own)))


@dataclass(frozen=True)
class Condition:
    rate: str
    above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        rate = rates(statistics)[self.rate]
        return rate > self.threshold if self.above else rate <= self.threshold


Rule = list[Condition]


def rates(statistics: Column) -> dict[str, Column]:
    """What conditions compare, from the statistics of a text with at least one word."""
    words, characters = statistics["n_words"], statistics["word_chars"]
    return {
        "symbols_per_word": statistics["n_symbols"] / words, "repeated_word_share": statistics["n_repeat_words"] / words,
        "duplicate_line_share": statistics["n_dup_lines"] / statistics["n_lines"], "word_length": characters / words,
        "capital_share": statistics["n_capitals"] / characters, "exclamations_per_word": statistics["n_exclamations"] / words}


def base_failed(statistics: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    words = statistics["n_words"]
    return (words < 50) | (100 * statistics["n_repeat_words"] > 50 * words)


def every(conditions: Rule, statistics: Column) -> Column:
    return reduce(and_, (condition.holds(statistics) for condition in conditions), F.lit(True))


def passed(thresholds: list[float], rate: Column) -> Column:
    """How many of the thresholds a rate is above."""
    return F.size(F.filter(F.lit(thresholds), lambda threshold: threshold < rate))


def grow(examples: DataFrame, thresholds: dict[str, list[float]], longest: int) -> Rule:
    """Add the condition with the largest information gain until only bad rows are left or nothing gains."""
    rule: Rule = []
    names = list(thresholds)
    while len(rule) < longest:
        bins = F.array(*(passed(thresholds[name], rates(F.col("statistics"))[name]) for name in names))
        counts = (examples.where(every(rule, F.col("statistics"))).select("bad", F.posexplode(bins).alias("rate", "bin"))
                  .groupBy("rate", "bin").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect())
        bad = sum(row.bad for row in counts if row.rate == 0)
        good = sum(row.good for row in counts if row.rate == 0)
        if not bad or not good:
            return rule if not good else []
        best = (0.0, None)
        for at, name in enumerate(names):
            own = [row for row in counts if row.rate == at]
            for place, threshold in enumerate(thresholds[name]):
                for above in (True, False):
                    b = sum(row.bad for row in own if (row.bin > place) == above)
                    g = sum(row.good for row in own if (row.bin > place) == above)
                    gain = b * (log2(b / (b + g)) - log2(bad / (bad + good))) if b else 0.0
                    best = max(best, (gain, Condition(name, above, threshold)), key=lambda pair: pair[0])
        if best[1] is None:
            return rule
        rule.append(best[1])
    return rule


def prune(examples: DataFrame, rule: Rule, precision: float) -> Rule:
    """The shortest beginning of the rule that is best on held-out rows; empty if that is not precise enough."""
    heads = [rule[:length] for length in range(1, len(rule) + 1)]
    counts = examples.agg(*(F.count_if(every(head, F.col("statistics")) & (F.col("bad") == value)) for head in heads for value in (True, False))).first()
    worth = []
    for at, head in enumerate(heads):
        bad, good = counts[2 * at], counts[2 * at + 1]
        if bad and bad / (bad + good) >= precision:
            worth.append(((bad - good) / (bad + good), -len(head), head))
    return max(worth, key=lambda found: found[:2])[2] if worth else []


def learn_rules(documents: DataFrame, labels: DataFrame, sample: int = 20_000, precision: float = 0.95,
                most: int = 8, longest: int = 3) -> list[Rule]:
    """Learn rules that reject documents of ``quality`` 0.

    Fits on at most ``sample`` rows of ``labels`` (``doc_id``, ``quality``),
    chosen by the hash of their id. Documents that fail the base rules teach
    nothing. Without bad examples there are no rules.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "bad").limit(sample))
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = stage(labelled.select("doc_id", "bad", text_statistics(F.col("text")).alias("statistics")), "examples")
    examples = examples.where(~base_failed(F.col("statistics"))).coalesce(1)
    bounds = examples.agg(*(F.percentile_approx(rate, QUANTILES).alias(name) for name, rate in rates(F.col("statistics")).items())).first()
    if bounds[0] is None:
        return []
    thresholds = {name: sorted(set(bounds[name])) for name in rates(F.col("statistics"))}
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules: list[Rule] = []
    while len(rules) < most:
        rule = grow(examples.where(~held_out), thresholds, longest)
        rule = rule and prune(examples.where(held_out), rule, precision)
        if not rule:
            break
        rules.append(rule)
        examples = examples.where(~every(rule, F.col("statistics")))
    return rules


def verdict(rules: list[Rule], statistics: Column) -> Column:
    """Whether a document is kept: the first rule that applies rejects it."""
    decision = F.when(base_failed(statistics), False)
    for rule in rules:
        decision = decision.when(every(rule, statistics), False)
    return decision.otherwise(True)


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, the text's statistics, ``base_failed`` and ``kept`` for every document.

    Null and blank texts have no words and fail. Rows that repeat an id or have
    none are judged by their own text; an empty table gives no rows; other
    columns are ignored.
    """
    return (documents.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
            .select("doc_id", "statistics.*", base_failed(F.col("statistics")).alias("base_failed"), verdict(rules, F.col("statistics")).alias("kept")))


def keep_good(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The ``documents`` that the rules keep, with all their columns."""
    return documents.where(let(text_statistics(F.col("text")), lambda statistics: verdict(rules, statistics)))
