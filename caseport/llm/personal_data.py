"""Find personal data, and the terms that give it away, and take both out of texts.

E-mail addresses, network addresses, payment cards and phone numbers are found
by form. Terms are found by information: over the whole corpus, the pointwise
mutual information of a term and a protected value says how much of the value's
information content the term discloses. A term that discloses more than a
threshold is generalised wherever it stands in a document with that value.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseport.llm.batches import map_slices
from caseport.session import stage

Span = tuple[str, int, int]
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NETWORK_ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
#: Terms have no punctuation, so a name is the same term in "Ann's" and "(Ann)".
TERM = re.compile(r"\w+")
SPANS = "array<struct<kind: string, start: int, end: int>>"


def emails(text: str) -> Iterator[Span]:
    """Every match has one @; its local part is the longest run of allowed characters before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield "email", start, free
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def by_form(text: str) -> list[Span]:
    """E-mail addresses, network addresses, cards and phone numbers, each kind in order of place."""
    found = list(emails(text))
    for match in NETWORK_ADDRESS.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", match[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= len(NOT_DIGITS.sub("", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def text_key(text: str) -> Column:
    """128 bits that stand for a text; a null text is an empty one."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("text_key")


def find_values(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``spans`` found by form; for texts with spans also their ``values`` and ``words``."""

    def find(batch: pa.RecordBatch) -> dict:
        texts = [text or "" for text in batch["text"].to_pylist()]
        found = [by_form(text) for text in texts]
        return {"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                "spans": [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in own] for own in found],
                "values": [list({text[start:end] for _, start, end in own}) for text, own in zip(texts, found, strict=True)],
                "words": [[{"term": word[0].lower(), "start": word.start(), "end": word.end()} for word in TERM.finditer(text)] if own else []
                          for text, own in zip(texts, found, strict=True)]}

    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text", text_key("text")]
    schema = f"doc_id long, text_key binary, spans {SPANS}, values array<string>, words array<struct<term: string, start: int, end: int>>"
    return map_slices(documents.select(*columns), find, schema)


def count_terms(documents: DataFrame) -> DataFrame:
    """``term`` and the number of documents ``with_term``."""

    def count(batch: pa.RecordBatch) -> dict:
        counts = Counter(term for text in batch["text"].to_pylist() for term in {word.lower() for word in set(TERM.findall(text or ""))})
        return {"term": list(counts), "with_term": list(counts.values())}

    return map_slices(documents.select("text"), count, "term string, with_term long").groupBy("term").agg(F.sum("with_term").alias("with_term"))


def disclosing_terms(documents: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """``text_key`` and the ``terms`` of that text that disclose at least ``threshold`` of the information of a value in it.

    With N documents, a value in v of them, a term in t and both in b, the
    value's share is p = v / N, and its estimated share among documents with the
    term is q = (b + p / 2) / (t + 1 / 2). The term discloses log(q / p) of
    log(1 / p). The half document that is added follows the corpus, so a single
    meeting says little among few documents and much among many.

    Most pairs meet in one text only, so its copies are all their b. These are
    decided by the text's rarest and most frequent values: between them the
    condition is convex in p. Pairs in two texts or more are counted, but never
    listed for the longest text with the value, so a directory of many values
    that other texts hold too is not multiplied by its words.
    """
    total = documents.count()
    holders = found.where(F.size("values") > 0).withColumn("length", F.size("words"))
    # Values of the same texts are disclosed by the same terms, so one group stands for all of them.
    values = holders.select("text_key", "length", F.explode("values").alias("value")).groupBy("text_key", "value").agg(
        F.count("*").alias("copies"), F.max("length").alias("length"))
    groups = values.groupBy("value").agg(F.sum("copies").alias("with_value"), F.count("*").alias("texts"), F.bit_xor(F.xxhash64("text_key")).alias("group"),
                                         F.max(F.struct("length", "text_key"))["text_key"].alias("longest"))
    held = stage(values.join(groups, "value").where(F.col("with_value") < total).select("text_key", "group", "with_value", "texts", "longest").distinct(), "values")

    words = (holders.select("text_key", F.explode(F.array_distinct(F.col("words.term"))).alias("term"))
             .groupBy("text_key", "term").agg(F.count("*").alias("copies")))
    # No value is in more of a term's documents than all values are, nor rarer than in one document.
    most = (F.col("with_any") + 0.5) / (F.col("with_term") + 0.5)
    rare = (words.groupBy("term").agg(F.sum("copies").alias("with_any")).join(count_terms(documents), "term")
            .where(most >= F.pow(F.lit(1 / max(total, 1)), F.lit(1 - threshold))).select("term", "with_term"))
    words = stage(words.join(rare, "term"), "terms")

    def discloses(together: Column, with_value: Column) -> Column:
        share = with_value / total
        return (together + share / 2) / (F.col("with_term") + 0.5) >= F.pow(share, F.lit(1 - threshold))

    ends = held.groupBy("text_key").agg(F.min("with_value").alias("fewest"), F.max("with_value").alias("most"))
    in_one = words.join(ends, "text_key").where(discloses(F.col("copies"), F.col("fewest")) | discloses(F.col("copies"), F.col("most"))).select("text_key", "term")

    shared = held.where("texts > 1")
    pairs = stage(shared.where("text_key != longest").join(words.where("with_term > 1"), "text_key"), "pairs")
    counted = pairs.groupBy("group", "with_value", "longest", "term", "with_term").agg(F.sum("copies").alias("together"))
    in_longest = words.select(F.col("text_key").alias("longest"), "term", F.col("copies").alias("more"))
    disclosed = stage(counted.join(in_longest, ["longest", "term"], "left").where(discloses(F.col("together") + F.coalesce("more", F.lit(0)), F.col("with_value")))
                      .select("group", "term", F.when(F.col("more").isNotNull(), F.col("longest")).alias("longest")), "disclosed")
    in_more = pairs.select("group", "term", "text_key").join(disclosed.select("group", "term"), ["group", "term"]).select("text_key", "term")
    also = disclosed.where("longest is not null").select(F.col("longest").alias("text_key"), "term")
    return in_one.union(in_more).union(also).groupBy("text_key").agg(F.collect_set("term").alias("terms"))


def personal_spans(documents: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans`` (kind, start, end in code points) of every document.

    Spans are ordered by kind, then by start. Null texts are empty; rows that
    repeat an id or have none keep the spans of their own text; an empty table
    gives no rows; other columns are ignored.
    """
    found = stage(find_values(documents), "values")

    def add(batch: pa.RecordBatch) -> dict:
        spans = batch["spans"].to_pylist()
        for own, words, terms in zip(spans, batch["words"].to_pylist(), batch["terms"].to_pylist(), strict=True):
            terms, inside = set(terms or []), {place for span in own for place in range(span["start"], span["end"])}
            own += [{"kind": "term", "start": word["start"], "end": word["end"]} for word in words
                    if word["term"] in terms and not (word["start"] in inside and word["end"] - 1 in inside)]
        return {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "spans": spans}

    # Written first, so that a text with very many copies can be split over tasks in the join.
    terms = stage(disclosing_terms(documents, found, threshold), "terms")
    joined = found.join(terms, "text_key", "left")
    return map_slices(joined.select("doc_id", "text_key", "spans", "words", "terms"), add, f"doc_id long, text_key binary, spans {SPANS}")


def replace_spans(text: str, spans: list[dict]) -> str:
    """Cut the text at each span that begins after all before it have ended."""
    parts, reached = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], span["end"])):
        if span["start"] >= reached:
            parts += text[reached:span["start"]], f"[{span['kind'].upper()}]"
        reached = max(reached, span["end"])
    return "".join(parts) + text[reached:]


def sanitize(documents: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``documents`` with each personal span replaced by its kind in brackets; all rows and columns stay.

    Overlapping spans are replaced together, under the kind of the first. Texts
    without spans, null ones included, are unchanged.
    """
    spans = personal_spans(documents, threshold).where(F.size("spans") > 0).select("text_key", "spans").dropDuplicates(["text_key"])
    spans = stage(spans, "spans")
    joined = documents.select(F.struct("*").alias("document"), text_key("text")).join(spans, "text_key", "left")

    columns = documents.columns

    def clean(batch: pa.RecordBatch) -> dict:
        document = dict(zip(columns, batch["document"].flatten(), strict=True))
        texts = zip(document["text"].to_pylist(), batch["spans"].to_pylist(), strict=True)
        return document | {"text": [replace_spans(text, own) if own else text for text, own in texts]}

    return map_slices(joined.select("document", "spans"), clean, documents.schema)
