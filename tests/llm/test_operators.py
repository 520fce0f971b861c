"""Corpus operators against plain versions, exact round trips and held-out labels."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain
from caseport.llm import batches, fingerprints, line_dedup, near_duplicates, packing, personal_data, pieces, warc
from caseport.session import stage


def by_id(frame, *columns):
    return {row.doc_id: tuple(row[name] for name in columns) if len(columns) > 1 else row[columns[0]] for row in frame.collect()}


def written(spans):
    return [f"{span.kind}:{span.start}:{span.end}" for span in spans]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    ordered = points[np.argsort(packing.hilbert_index(points, 3))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def copies(seed):
    """Made-up texts: originals, copies with a few words changed, and one family whose copies differ from each other."""
    draw = random.Random(seed)
    texts = []
    for size in (1, 2, 3, 12):
        words = [f"w{draw.randrange(10**6)}" for _ in range(200)]
        texts.append(" ".join(words))
        for _ in range(size):
            changed = list(words)
            for place in draw.sample(range(200), draw.choice([1, 4, 6, 9])):
                changed[place] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(changed))
    draw.shuffle(texts)
    return dict(enumerate(texts))


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(own, own + 1) for own in range(1, 40)] + [(50, 51)], "u bigint, v bigint")
    found = {row.node: row.component for row in near_duplicates.connected_components(chain).collect()}
    assert found == {own: 1 for own in range(1, 41)} | {50: 50, 51: 50}


def test_archives_give_back_every_record(spark, tmp_path):
    # Made-up captures; one payload holds a record's own separators, and one capture has two requests.
    payload = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [("<r1>", "response", "http://a\r\nX: 1", ["<q1>"], None, f"HTTP/1.1 200 OK\r\n\r\n{payload}"), ("<q1>", "request", None, ["<r1>"], None, "GET /"),
            ("<q3>", "request", None, ["<r1>", "<r2>"], None, "GET /again"), ("<m1>", "metadata", None, ["<r1>"], None, None), ("<q2>", "request", None, ["<lost>"], None, "GET /lost")]
    records = spark.createDataFrame(rows, "record_id string, type string, uri string, concurrent_to array<string>, refers_to string, block string")
    records = records.withColumns({"payload_digest": F.lit(None).cast("string"), "content_type": F.lit("text/html")})
    warc.write_archives(records, f"{tmp_path}/archives", records_per_file=2)
    back = warc.read_archives(spark, f"{tmp_path}/archives").withColumn("payload", warc.http_payload(F.col("block")))
    found = {row.capture_id: row for row in warc.assemble(back).collect()}
    assert set(found) == {"<r1>", "<r2>", "<lost>"} and found["<lost>"].response is None and found["<lost>"].metadata == []
    assert found["<r1>"].response.payload == payload and found["<r1>"].response.uri == "http://a X: 1" and found["<r1>"].metadata[0].record_id == "<m1>"
    assert {record.record_id for record in found["<r1>"].requests} == {"<q1>", "<q3>"} and found["<r2>"].requests[0].concurrent_to == ["<r1>", "<r2>"]
    assert spark.range(1).select(warc.payload_digest(F.lit(payload))).first()[0] == plain.base32_sha1(payload)


def test_revisits_point_to_the_largest_key(spark):
    rows = [(0, 1, "a"), (1, 2, "a"), (2, 3, "b"), (3, 4, None), (4, 5, ""), (5, None, "a"), (6, 2, "a")]
    captures = spark.createDataFrame(rows, "row bigint, page bigint, html string")
    found = {row.row: row.original for row in warc.mark_revisits(captures, "row", "page", "html").collect()}
    assert found == {0: 6, 1: 6, 2: None, 3: 4, 4: None, 5: 6, 6: None}


def test_every_page_comes_back_from_its_archive(spark, tmp_path):
    # Made-up pages: ids that are null or repeated, equal, empty and null payloads.
    rows = [(1, "é<p>"), (2, "é<p>"), (2, "own"), (None, "alone"), (None, "é<p>"), (4, None), (5, ""), (6, "x" * 50_000)]
    pages = spark.createDataFrame([(own, f"http://a/{at}", html, "GET /") for at, (own, html) in enumerate(rows)], "page_id bigint, url string, html string, request string")
    expected = []
    for own, html in rows:
        holder = max(other or 0 for other, text in rows if (text or "") == (html or ""))
        revisit = holder != (own or 0)
        expected.append((own, len((html or "").encode()), plain.base32_sha1(html or ""), "revisit" if revisit else "response", holder if revisit else None))
    warc.write_archives(warc.page_records(pages), f"{tmp_path}/archives")
    found = [tuple(row) for row in warc.archived_pages(spark, f"{tmp_path}/archives").collect()]
    assert Counter(found) == Counter(expected)
    warc.write_archives(warc.page_records(pages.limit(0)), f"{tmp_path}/none")
    assert warc.archived_pages(spark, f"{tmp_path}/none").count() == 0


def test_shared_passages_share_a_fingerprint(spark):
    pair = spark.createDataFrame([("a b c d e f g h i j k l m n", "x y c d e f g h i j k l m n z z"), (None, "")], "one string, other string")
    found = [row[0] for row in pair.select(fingerprints.likeness(fingerprints.winnow(F.col("one")), fingerprints.winnow(F.col("other")))).collect()]
    assert found[0] > 0 and found[1] == 1


def test_short_and_unspaced_passages_share_a_fingerprint(spark):
    pair = spark.createDataFrame([("a b c d e f g h", "x y a b c d e f z"), ("我們今天在公園裡散步", "他說今天在公園裡見面"), ("我們今天", "他說再見")], "one string, other string")
    found = [row[0] for row in pair.select(fingerprints.likeness(fingerprints.winnow(F.col("one")), fingerprints.winnow(F.col("other")))).collect()]
    assert found[0] > 0 and found[1] > 0 and found[2] == 0


def test_long_parts_are_cut_where_no_piece_lies():
    encoder = pieces.encoder(pieces.model_path(None))
    draw = random.Random(4)
    parts = [" " + "".join(draw.choices("abcdeqXZ漢字走9", k=200)) for _ in range(20)]
    for part in parts:
        short = encoder.shorter(part)
        assert len(short) > 5 and "".join(short) == part and b"".join(encoder.split(short)) == encoder.split([part])[0]


def test_caches_are_emptied_by_size(monkeypatch):
    monkeypatch.setattr(batches, "CACHE_BYTES", 10_000)
    hashes = batches.WordHashes()
    first = hashes["one"], hashes["x" * 10_000]
    assert set(hashes) == {"one", "x" * 10_000}
    hashes["two"]
    assert set(hashes) == {"two"} and (hashes["one"], hashes["x" * 10_000]) == first


def test_split_has_the_best_score():
    vocabulary = pieces.Pieces(["▁", "a", "b", "ab", "ba", "aba", "▁a", "bab"] + [f"<0x{byte:02X}>" for byte in range(256)],
                               np.array([-3.0, -2.1, -2.2, -2.9, -3.1, -4.7, -2.5, -4.4] + [0] * 256), np.array([True] * 8 + [False] * 256), np.arange(8, 264))
    encoder = pieces.Encoder(vocabulary)
    scores = {text.replace("▁", " "): score for text, score in zip(vocabulary.texts[:8], vocabulary.scores)}

    def best(text):
        return max((scores[text[:size]] + best(text[size:]) for size in range(1, len(text) + 1) if text[:size] in scores), default=0 if not text else -1e9)

    draw = random.Random(1)
    parts = [" " + "".join(draw.choices("ab", k=draw.randrange(1, 9))) for _ in range(200)]
    for part, ids in zip(parts, encoder.split(parts)):
        own = np.frombuffer(ids, "<i4")
        assert "".join(vocabulary.texts[piece] for piece in own).replace("▁", " ") == part
        assert vocabulary.scores[own].sum() == pytest.approx(best(part))


def test_term_that_gives_a_value_away_is_replaced(spark):
    # Made-up people: the nickname stands only beside one address.
    rows = [(own, f"note{own} from Zorro a@b.org about things" if own < 8 else f"note{own} from someone about things") for own in range(200)]
    clean = by_id(personal_data.sanitize(spark.createDataFrame(rows, "doc_id bigint, text string")), "text")
    assert clean[3] == "note3 from [TERM] [EMAIL] about things" and clean[50] == rows[50][1]


def test_term_beside_a_value_of_one_text_is_replaced(spark):
    # Made-up people: the name and the address stand in one document only.
    rows = [(own, "a note from Quixote q@b.org about things" if own == 7 else "a note from someone about things") for own in range(200)]
    clean = by_id(personal_data.sanitize(spark.createDataFrame(rows, "doc_id bigint, text string")), "text")
    assert clean[7] == "a note from [TERM] [EMAIL] about things" and clean[8] == rows[8][1]


def test_disclosing_term_is_replaced_everywhere_in_documents_with_the_value(spark):
    # Made-up people: the name also stands far from the address, with other punctuation.
    far = " and so on" * 60
    rows = [(own, f"Quixote writes{far} to q@b.org{far} (Quixote's note)" if own < 6 else f"someone writes{far} to a note") for own in range(200)]
    clean = by_id(personal_data.sanitize(spark.createDataFrame(rows, "doc_id bigint, text string")), "text")
    assert clean[3].startswith("[TERM] writes and") and "to [EMAIL] and" in clean[3] and clean[3].endswith("([TERM]'[TERM] note)") and clean[50] == rows[50][1]


def test_disclosing_terms_are_those_that_counting_all_pairs_finds(spark):
    # Made-up people: a directory lists everybody, most have a page of their own, some pages are copied, some names are shared.
    draw = random.Random(9)
    people = [(f"name{own // 2 if own % 5 == 0 else own}", f"u{own}@b.org") for own in range(60)]
    texts = [" ".join(f"{name} {address}" for name, address in people)]
    texts += [f"{name} writes {draw.choice(['poems', 'code', 'music'])} at {address}" for name, address in people[:40] for _ in range(draw.choice([1, 1, 3]))]
    texts += [f"nothing about anybody, note {own}" for own in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")

    terms = [set(word.lower() for word in personal_data.TERM.findall(text)) for text in texts]
    values = [{text[start:end] for _, start, end in personal_data.by_form(text)} for text in texts]
    with_term, with_value = Counter(term for own in terms for term in own), Counter(value for own in values for value in own)
    both = Counter((value, term) for own, held in zip(terms, values) for value in held for term in own)
    share = {value: count / len(texts) for value, count in with_value.items()}
    disclosing = {pair for pair, count in both.items() if (count + share[pair[0]] / 2) / (with_term[pair[1]] + 0.5) >= share[pair[0]] ** 0.1}
    expected = {text: {term for value in held for term in own if (value, term) in disclosing} for text, own, held in zip(texts, terms, values)}

    found = personal_data.find_values(table).cache()
    keys = {row.text_key: texts[row.doc_id] for row in found.collect()}
    got = {keys[row.text_key]: set(row.terms) for row in personal_data.disclosing_terms(table, found, 0.9).collect()}
    assert got == {text: own for text, own in expected.items() if own} and len(got) > 20


def test_directory_is_not_multiplied_by_its_values(spark, monkeypatch):
    # Made-up people: each is in the directory and on one page; the pairs written must grow with the texts' length.
    written = []
    monkeypatch.setattr(personal_data, "stage", lambda frame, name: written.append((name, stage(frame, name))) or written[-1][1])
    people = [f"name{own} u{own}@b.org" for own in range(300)]
    table = spark.createDataFrame(list(enumerate([" ".join(people), *people])), "doc_id bigint, text string")
    assert personal_data.personal_spans(table).count() == 301
    terms = sum(len(set(personal_data.TERM.findall(row.text))) for row in table.collect())
    assert max(frame.count() for _, frame in written) <= terms


def test_known_lines_are_merged_as_they_lie(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(line_dedup.BUCKET_ORDER, "true")

    def keys(own, first, last):
        return own.range(first, last).selectExpr("id AS key_high", "-id AS key_low", "id AS owner").groupBy(*line_dedup.KEY).agg(F.min("owner").alias("owner"))

    runs = line_dedup.LineRuns(spark, f"{tmp_path}/it's here", fanout=3)
    added = [runs.add(keys(spark, first, first + 10)) for first in (0, 5, 10, 15)]
    assert [spark.read.parquet(path).count() for path in added] == [10, 5, 5, 5] and [len(level) for level in runs.levels] == [1, 1]
    # Another session goes on with the same runs, and neither shuffles nor sorts them.
    later = line_dedup.LineRuns(session, runs.folder, levels=runs.levels, buckets=runs.buckets)
    session.conf.set("spark.sql.shuffle.partitions", runs.buckets)
    unseen = later.unseen(keys(session, 20, 30))
    assert sorted(row.owner for row in unseen.collect()) == [25, 26, 27, 28, 29]
    plan = later.unseen(keys(session, 20, 30))._jdf.queryExecution().executedPlan().toString()
    assert [plan.count(step) for step in ("SortMergeJoin", "Exchange", "Sort [")] == [2, 1, 1], plan
    later.close()
    runs.close()
