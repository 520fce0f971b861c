"""Exact duplicates, dataset manifests and token alignment against plain versions."""

import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import plain
from caseport.llm import alignment, manifest


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def plain_manifest(rows, fields, present):
    """Leaf, subroot, root, proof and folded root by id; ``rows`` and ``present`` are dictionaries."""
    written = lambda row: plain.sha256("".join("-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}" for name in fields))

    def levels(nodes):
        found = [nodes]
        while len(found[-1]) > 1:
            found.append([plain.sha256("".join(found[-1][at:at + 8])) for at in range(0, len(found[-1]), 8)])
        return found

    def siblings(tree, place):
        for level in tree[:-1]:
            start = place // 8 * 8
            yield "".join(level[start:place]), "".join(level[place + 1:start + 8])
            place //= 8

    groups = defaultdict(list)
    for row, now in sorted(zip(rows, present), key=lambda pair: pair[0]["doc_id"]):
        groups[row["lang"]].append((row, now))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [levels([written(row) for row, _ in groups[name]]) for name in names]
    top, found = levels([tree[-1][0] for tree in trees]), {}
    for at, name in enumerate(names):
        for place, (row, now) in enumerate(groups[name]):
            steps, digest = [*siblings(trees[at], place), *siblings(top, at)], written(now)
            for left, right in steps:
                digest = plain.sha256(left + digest + right)
            found[row["doc_id"]] = (written(row), trees[at][-1][0], top[-1][0], plain.sha256("".join(map("".join, steps))), digest, digest == top[-1][0])
    return found


@pytest.mark.parametrize("groups", [["en"], [None, "", "de", "é", *"abcdefgh"]])
def test_manifest_proves_each_row(spark, groups):
    # Made-up rows; the last group has one row, and every fifth text is changed afterwards.
    rows = [{"doc_id": own * 7 % 1201, "lang": groups[own % max(1, len(groups) - 1)], "text": None if own % 11 == 0 else f"Tëxt {own}"} for own in range(1200)]
    rows.append({"doc_id": 5000, "lang": groups[-1], "text": ""})
    present = [row | {"text": "changed" if row["doc_id"] % 5 == 0 else row["text"]} for row in rows]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    now = {"text": F.when(F.col("doc_id") % 5 == 0, "changed").otherwise(F.col("text"))}
    found = {row.doc_id: tuple(row)[1:] for row in manifest.check_rows(table, ["doc_id", "text"], "lang", now).collect()}
    assert found == plain_manifest(rows, ["doc_id", "text"], present)
