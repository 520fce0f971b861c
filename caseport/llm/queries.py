"""Ready-to-run corpus jobs: each takes ``(spark, folder)`` and covers the folder's whole tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseport.llm import (alignment, exact_duplicates, fingerprints, line_dedup, near_duplicates, packing, personal_data, pieces, quality_rules,
                          secret_scan, toxicity)
from caseport.llm.batches import read_table
from caseport.session import checkpoint_dir


def places(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def counted(spans: Column, kinds: list[str]) -> list[Column]:
    """A count of spans for each kind, the digest of these kinds' spans, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda span: span["kind"].isin(kinds))
    return [*map(count, kinds), F.sha2(places(base), 256).alias("base_sha256"), places(spans).alias("spans")]


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.piece_checksums(packing.pack_documents(read_table(spark, folder, "documents")))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document. Each corpus folder has a ledger, so its texts are not scanned again in a later run."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = secret_scan.update_ledger(documents, f"{checkpoint_dir(spark)}/secret-ledger-{hashlib.sha256(folder.encode()).hexdigest()[:16]}")
    found = secret_scan.findings(documents, ledger, "doc_id")
    return found.select("doc_id", *counted(F.col("spans"), ["assign", "access", "hex"]))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stays."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the documents never teaches the model."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.learn(documents, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compare_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of each ``text`` and ``edited_text``, and how alike the text's is to that and to ``next_text``'s."""
    found = texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        *(fingerprints.winnow(F.col(name)).alias(name) for name in ("text", "edited_text", "next_text")))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.written(F.col("text")).alias("fingerprint"),
        fingerprints.written(F.col("edited_text")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("text"), F.col("edited_text")).alias("near_edited"),
        fingerprints.likeness(F.col("text"), F.col("next_text")).alias("near_next"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that a document with a smaller id holds."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the learned rules keep it."""
    documents = read_table(spark, folder, "documents")
    rules = quality_rules.learn_rules(documents, read_table(spark, folder, "labels"))
    verdicts = quality_rules.judge(documents, rules)
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The subword pieces of every document (32-bit little-endian ids), and the text that they decode to, with checksums of both."""
    decoded = pieces.decode_texts(pieces.encode_texts(read_table(spark, folder, "documents")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
                          F.sha2("text", 256).alias("decoded_sha256"), "ids", "text")


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document, and the terms that give it away."""
    found = personal_data.personal_spans(read_table(spark, folder, "documents"))
    return found.select("doc_id", *counted(F.col("spans"), ["email", "ip", "card", "phone"]))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each text, and how many documents hold it."""
    return exact_duplicates.mark_duplicates(read_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens meet in every document, and how usual its token pairs are in the corpus."""
    return alignment.align_tokenizers(read_table(spark, folder, "documents"))
