"""The benchmark index against a plain BM25 loop. All texts are made up."""

import math
import random

import pyarrow as pa
import pytest

from relgate.llm import decontamination as dec


def _items(spark, n=150):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefg", k=draw.randint(2, 5))) for _ in range(300)]
    weights = [1 / (k + 1) for k in range(300)]
    return vocabulary, weights, [" ".join(draw.choices(vocabulary, weights, k=draw.randint(6, 60))) for _ in range(n)]


@pytest.mark.parametrize("least", [0.05, 0.3, 0.6])
def test_search_scores_equal_plain_bm25(spark, least):
    vocabulary, weights, items = _items(spark)
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    [[index]] = dec.build_indexes(table)
    words = [t.split() for t in items]
    held = {w: sum(w in t for t in words) for w in {w for t in words for w in t}}
    mean = sum(map(len, words)) / len(words)
    impact = lambda w, t: math.log(1 + (len(words) - held[w] + 0.5) / (held[w] + 0.5)) * t.count(w) * (dec.K1 + 1) / (
        t.count(w) + dec.K1 * (1 - dec.B + dec.B * len(t) / mean)
    )
    draw = random.Random(9)
    for _ in range(40):
        passage = draw.choices(vocabulary, weights, k=100) + draw.choice(words)[: draw.randint(0, 30)]
        want = {}
        for i, t in enumerate(words):
            score = sum(impact(w, t) for w in set(t) & set(passage)) / sum(impact(w, t) for w in set(t))
            if score >= least:
                want[i] = pytest.approx(score)
        assert dict(index.search(dec._words(pa.array([" ".join(passage)]))[2], least)) == want


def test_an_item_is_judged_alone(spark):
    """Scattered pieces of an item are no leak, however long another item is."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("hijklmnop", k=7))
    item, long_item = [word() for _ in range(40)], " ".join(word() for _ in range(700))
    scattered = " ".join(" ".join(item[k : k + 8]) + " " + " ".join(word() for _ in range(150)) for k in range(0, 40, 8))
    texts = [scattered, " ".join(item), "x " * 70_000 + " ".join(item) + " y", "pre " * 100 + long_item, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for others in ([], [(2, long_item)]):
        benchmark = spark.createDataFrame([(1, " ".join(item)), *others], "item_id bigint, text string")
        found = {(r.doc_id, r.item_id) for r in dec.benchmark_matches(docs, benchmark).collect()}
        assert found == {(1, 1), (2, 1)} | ({(3, 2)} if others else set())
        left = {r.doc_id for r in dec.without_benchmark(docs, benchmark).collect()}
        assert left == set(range(6)) - {d for d, _ in found}
