"""Mixtures against a draw by hand. All documents are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from relgate.llm import mixture

LEDGER = "doc_id bigint, domain string, lang string, source string, n_tokens bigint"


def _rows():
    draw = random.Random(2)
    leaves = [("web", "en", "a"), ("web", "en", "b"), ("web", "de", "a"), ("forum", "", "c")]
    # One document in ten is long, and one leaf holds most of them all.
    return [(i, *leaves[min(3, draw.randrange(12))], 4000 if draw.random() < 0.1 else draw.randint(0, 60)) for i in range(1600)]


@pytest.mark.parametrize("share, epochs", [(0.3, 1), (0.9, 3), (2.5, 3)])
def test_draw_equals_one_by_hand(spark, share, epochs):
    rows = _rows()
    ledger = spark.createDataFrame(rows, LEDGER)
    weights = {"domain": {"forum": 3.0}, "lang": {"en": 5.0}}
    available = Counter()
    for _, *leaf, n in rows:
        available[tuple(leaf)] += n
    leaves = spark.createDataFrame([(*leaf, n) for leaf, n in available.items()], "domain string, lang string, source string, available bigint")
    total = F.lit(share * sum(available.values()))
    budgets = {(r.domain, r.lang, r.source): r.budget for r in mixture.leaf_budgets(leaves, total, weights, epochs).collect()}
    want = set()
    for leaf, budget in budgets.items():
        whole = int(budget / available[leaf] + 1e-9)
        own = [(r[0], r[4]) for r in rows if r[1:4] == leaf]
        want |= {(d, e) for d, _ in own for e in range(1, whole + 1)}
        order = spark.createDataFrame(own, "doc_id bigint, n bigint").withColumn("draw", F.xxhash64(F.lit(mixture.SEED), F.lit(whole + 1), "doc_id"))
        rest, used = budget - whole * available[leaf], 0
        for r in sorted(order.collect(), key=lambda r: (r.draw % mixture.SLICES, r.draw)):
            if used + r.n / 2 > rest:
                break
            used += r.n
            want.add((r.doc_id, whole + 1))
        assert abs(used - rest) <= 2000
    found = [(r.doc_id, r.epoch) for r in mixture.select_tokens(ledger, share, weights, epochs).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_blank_texts_have_no_tokens(spark):
    texts = [None, "", " \n\t", "a", " a\u00a0b  c\n", "\x1f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "null as lang", "'s' as source")
    domains = spark.createDataFrame([("s", "web"), ("s", "web"), (None, "x")], "source string, domain string")
    found = mixture.token_ledger(docs, domains).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == [0, 0, 0, 1, 2, 1]
    assert {(r.domain, r.lang, r.source) for r in found} == {("web", "", "s")}


def test_documents_keep_their_columns(spark):
    rows = [(i if i % 50 else None, "word " * (i % 9), "en", None if i % 3 else "s", "kept", i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, domain string, epochs int")
    found = mixture.mix_documents(docs, 0.5)
    assert found.schema == docs.schema
    got = [tuple(r) for r in found.collect()]
    assert set(got) <= set(rows) and len(got) == len(set(got))
    words = lambda rs: sum(r[1].count("word") for r in rs)
    assert abs(words(got) - 0.5 * words(rows)) < 80
    assert mixture.mix_documents(docs, 1.0).count() == len(rows)
