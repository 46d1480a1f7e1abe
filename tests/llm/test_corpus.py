"""Corpus operators against brute force, round trips and held-out labels.

All texts here are made up for the tests.
"""

import functools
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import pyarrow as pa
import pytest

from relgate.llm import (
    decontamination,
    exchange,
    jaccard_join,
    license_scan,
    mixture,
    quality_neighbours,
    rule_ledger,
    substring_repeats,
    token_files,
    toxicity,
    window_dedup,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, chunk string, bucket int"
WORD = r"[^\x20\x09-\x0D]+"


def _texts():
    """Invented texts with copies, edited copies, shared passages and odd rows."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    rows = []
    for i in range(60):
        words = draw.choices(vocabulary, k=draw.randint(30, 120))
        if i % 3 == 1:
            words = rows[-1].split(" ")
            words[draw.randrange(len(words))] = "changed"
        if i % 5 == 2:
            words[10:10] = passage.split()
        rows.append(" ".join(words))
    rows += [rows[0], rows[0].upper(), "", None, " \n\t", "one two", "One  two", "word " * 300, "x" * 5000, "a\nb\na\n", passage]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "en" if i % 2 else None, f"src{i % 4}", "extra", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {3 * i: t or "" for i, t in enumerate(_texts())}


def _keep(units, first, doc, width, name):
    gone = [False] * len(units)
    for k in range(len(units) - width + 1):
        if first[name(units[k : k + width])] < doc:
            gone[k : k + width] = [True] * width
    return gone


def _first_documents(texts, width, name):
    first = {}
    for doc, units in texts.items():
        for k in range(len(units) - width + 1):
            first.setdefault(name(units[k : k + width]), doc)
    return first


@pytest.mark.parametrize("chunk_bytes,spread_from", [(exchange.CHUNK_BYTES, window_dedup.SPREAD_FROM), (4000, 1), (4000, 4)])
def test_window_dedup_equals_brute_force(docs, texts, monkeypatch, chunk_bytes, spread_from):
    """Also with many chunks, where the windows of all or of the widely shared minimisers spread."""
    monkeypatch.setattr(exchange, "in_chunks", functools.partial(exchange.in_chunks, chunk_bytes=chunk_bytes))
    words = {i: re.findall(WORD, t) for i, t in texts.items()}
    first = _first_documents(words, 13, tuple)
    found = {r.doc_id: r for r in window_dedup.remove_repeated_windows(docs, spread_from=spread_from).collect()}
    assert set(found) == set(texts)
    for doc, units in words.items():
        gone = _keep(units, first, doc, 13, tuple)
        kept = " ".join(w for w, g in zip(units, gone) if not g)
        assert (found[doc].n_words, found[doc].n_removed, found[doc].kept_text) == (len(units), sum(gone), kept)
        assert found[doc].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_substring_removal_equals_brute_force(docs, texts):
    data = {i: t.encode() for i, t in texts.items()}
    first = _first_documents(data, 50, bytes)
    found = {r.doc_id: r for r in substring_repeats.remove_repeats(docs).collect()}
    for doc, units in data.items():
        gone = _keep(units, first, doc, 50, bytes)
        kept = bytes(b for b, g in zip(units, gone) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        row = found[doc]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(units), sum(gone), spans, kept)


def test_repeat_groups_name_equal_strings(docs, texts):
    groups = {}
    for r in substring_repeats.repeat_groups(docs).collect():
        string = texts[r.doc_id].encode()[r.start : r.start + r.length]
        assert r.length >= 50 and len(string) == r.length and r.first_doc <= r.doc_id
        assert groups.setdefault(r.repeat_id, string) == string
    assert groups


def test_jaccard_components_equal_brute_force(docs, texts):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())
    component = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    # Small blocks take the path of large groups.
    for block in (2048, 3):
        found = jaccard_join.jaccard_components(docs, block=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), component[d]) for d in sets}


def test_one_row_of_each_component_stays(spark):
    draw = random.Random(8)
    a, b, c, d = (" ".join("".join(draw.choices("abcdef", k=5)) for _ in range(40)) for _ in range(4))
    # Ids 2 and 3 stand for several texts each, one of them a copy; the row (4, c) comes three times.
    rows = [(1, a), (2, a), (2, b), (3, b + " end"), (3, d), (4, c), (4, c), (4, c), (None, d), (5, ""), (5, None)]
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "doc_id bigint, text string, chunk string")
    found = jaccard_join.one_per_component(docs)
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text or "") for r in found.collect())) == sorted([(1, a), (2, b), (3, d), (4, c), (5, ""), (5, "")])


def test_rule_ledger_counts_and_ablations(docs, texts):
    ledger = rule_ledger.rule_ledger(docs)
    for r in ledger.collect():
        words = re.findall(WORD, texts[r.doc_id])
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(WORD, x)]
        assert r.n_dup_lines == len(lines) - len(set(lines))
    kept = ledger.filter(rule_ledger.passes("standard-2")).count()
    for row in rule_ledger.ablations(ledger).collect():
        rules = [r for r in rule_ledger.POLICIES["standard-2"] if r != row.rule]
        assert ledger.filter(rule_ledger.passes(rules)).count() - kept == row.failed_alone


def test_token_files_round_trip(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    folder = os.path.join(scratch, "tokens-test")
    token_files.write_tokens(docs, folder, path)
    found = {r.doc_id: r for r in token_files.read_tokens(spark, folder).collect()}
    start = 0
    for doc in sorted(texts):
        ids = Tokenizer.from_file(path).encode(texts[doc], add_special_tokens=False).ids + [token_files.END_ID]
        assert (found[doc].ids, found[doc].start) == (ids, start)
        assert found[doc].ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)


@pytest.mark.parametrize("text", ["It's <|endoftext|> THE end", "H̱ello Å é", "a…!!b 12ab'll", "\x1cx\x1fy z"])
def test_pieces_encode_like_whole_texts(text):
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    with open(path, encoding="utf-8") as file:
        ids, _ = token_files.PieceEncoder(file.read()).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packed_values_return():
    import numpy as np

    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 8], np.uint32)
    for n in range(len(values) + 1):
        assert token_files.unpack(*token_files.pack(values[:n]), n).tolist() == values[:n].tolist()


def test_budget_goes_to_siblings_before_ancestors(spark):
    leaves = [("web", "en", "a", 10), ("web", "en", "b", 1000), ("forum", "en", "c", 1000)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, available bigint")
    from pyspark.sql import functions as F

    weights = {"domain": {"web": 1.0, "forum": 1.0}}
    found = {r.source: r.budget for r in mixture.leaf_budgets(table, F.lit(400), weights, 1).collect()}
    assert found == pytest.approx({"a": 10, "b": 190, "c": 200})


def test_license_scan_finds_notices(spark):
    filler = "some other words stand here and go on for quite a while until the end "
    rows = [(i, f"{filler * (i % 3)}{wording}. {filler}") for i, (_, wording) in enumerate(license_scan.NOTICES)]
    docs = spark.createDataFrame([*rows, (90, filler), (91, None), (92, "")], "doc_id bigint, text string")
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs, license_scan.notice_table(spark)).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(license_scan.NOTICES)}


def test_license_scan_finds_long_notices_whole(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(700)]
    lengths = [11, 13, 15, 16, 40, 700]
    notices = [(f"L{n}", " ".join(draw.sample(words, n))) for n in lengths]
    notices += [("V2", notices[4][1] + " version 2"), ("V3", notices[4][1] + " version 3")]
    filler = "other text stands here "
    rows = [(10 * k + shift, "x " * shift + filler + text + ". " + filler) for k, (_, text) in enumerate(notices) for shift in range(5)]
    rows += [(1000 + n, filler + " ".join(text.split()[: n * 4 // 5]) + " " + filler) for n, (_, text) in zip(lengths, notices)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs, license_scan.notice_table(spark, notices)).collect()}
    expected = {(10 * k + shift, name) for k, (name, _) in enumerate(notices) for shift in range(5)}
    assert found == expected | {(10 * k + shift, "L40") for k in (6, 7) for shift in range(5)}


def test_license_scan_knows_standard_headers(spark):
    texts = {
        "GPL-3.0": "This file is part of a tool. It is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or"
        " (at your option) any later version.",
        "CC-BY-4.0": "This article is distributed under the Creative Commons Attribution 4.0 International License.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id bigint, text string")
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs, license_scan.notice_table(spark)).collect()}
    assert found == set(enumerate(texts))


def test_benchmark_items_are_found(spark, docs, texts):
    items = [(7, " ".join(texts[0].split()[:25])), (8, "nothing like this occurs in any text at all"), (9, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert {d for d, i in found if i == 7} >= {0, 180} and {i for _, i in found} == {7}
    assert docs.count() - decontamination.without_benchmark(docs, benchmark).count() == len(found)


def test_short_benchmark_items_must_occur_whole(spark):
    # Made-up items of one to five words.
    items = ["zebra", "red fox", "blue owl sings", "green cat sleeps late", "grey dog runs very far"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    filler = " and then some more "
    rows = [(i, filler + item + filler) for i, item in enumerate(items)]
    rows += [(10 + i, filler + filler.join(reversed(item.split())) + filler) for i, item in enumerate(items) if i]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(len(items))}


def test_benchmark_items_without_an_id_are_found(spark):
    text = "which of these made up words would never stand in any other question"
    benchmark = spark.createDataFrame([(None, text), (4, "an item of other words that no document here has in it")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "before " + text + " after"), (2, "clean")], "doc_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()] == [(1, None)]
    assert [r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()] == [2]


@pytest.mark.parametrize("module, scores, label", [(quality_neighbours, "quality_scores", "quality"), (toxicity, "toxicity_scores", "toxic")])
def test_classifiers_on_held_out_labels(spark, data_root, module, scores, label):
    path = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    rows = [r for r in getattr(module, scores)(spark, path).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) > 0.95 * len(rows)


@pytest.mark.parametrize(
    "run",
    [
        window_dedup.remove_repeated_windows,
        substring_repeats.remove_repeats,
        jaccard_join.jaccard_components,
        rule_ledger.rule_ledger,
        token_files.encode_documents,
        lambda d: mixture.select_tokens(mixture.token_ledger(d)),
        mixture.mix_documents,
        lambda d: decontamination.without_benchmark(d, d.selectExpr("doc_id as item_id", "text")),
        lambda d: license_scan.scan_licenses(d, license_scan.notice_table(d.sparkSession)),
        lambda d: decontamination.benchmark_matches(d, d.selectExpr("doc_id as item_id", "text")),
        lambda d: quality_neighbours.score_quality(d, quality_neighbours.train(d, d.selectExpr("doc_id", "1 as quality"))),
        lambda d: toxicity.score_toxicity(d, toxicity.train(d, d.selectExpr("doc_id", "1 as toxic"))),
    ],
)
def test_empty_tables_and_missing_ids(docs, run):
    assert run(docs.limit(0)).count() == 0
    odd = docs.filter("doc_id < 9").selectExpr("cast(null as bigint) as doc_id", "text", "lang", "source", "chunk", "bucket")
    run(odd.unionByName(odd)).collect()


def test_removal_needs_little_more_memory_than_a_chunk():
    texts = [f"{i:07d} " * 500 for i in range(1000)]  # made up for the test
    docs = pa.table({"doc_id": range(1000), "text": texts})
    repeats = substring_repeats._schema(substring_repeats.REPEATS).empty_table()
    tracemalloc.start()
    try:
        kept = substring_repeats._remove(docs, repeats, 50, 20, False)
        assert tracemalloc.get_traced_memory()[1] < 15 * sum(map(len, texts))
    finally:
        tracemalloc.stop()
    assert kept["n_bytes"].to_pylist() == [4000] * 1000 and not any(kept["n_removed"].to_pylist())


def test_removal_takes_repeats_of_many_copies_in_parts():
    text = "".join(random.Random(5).choices("abcdefgh", k=100))  # made up for the test
    docs = pa.table({"doc_id": range(2000), "text": [text] * 2000})
    names = substring_repeats._Segments(docs, 50, 20).names()[:1]
    spans = {"segment": names.repeat(2000).tobytes(), "span": b"\x3c\x00" * 2000, "first_doc": bytes(8 * 2000)}
    repeats = pa.Table.from_pylist([{"chunk": 0, **spans}], substring_repeats._schema(substring_repeats.REPEATS))
    tracemalloc.start()
    try:
        kept = substring_repeats._remove(docs, repeats, 50, 20, False)
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()
    assert kept["n_removed"].to_pylist() == [0] + [60] * 1999 and kept["n_spans"].to_pylist() == [0] + [1] * 1999
