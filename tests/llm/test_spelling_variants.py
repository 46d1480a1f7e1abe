"""Spelling variants against comparing all pairs of words. All texts are made up."""

import random
import re
import zlib
from collections import Counter

import pytest

from relgate.llm import spelling_variants as variants


def _near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _expected(counts, ratio=2):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        if form and counts[form] < ratio * n:
            form = None
        found[word] = (form, n, len(near), counts.get(form))
    def root(word):
        return root(found[word][0]) if found[word][0] else word
    return {w: (form, root(w), n, near, form_n) for w, (form, n, near, form_n) in found.items()}


def _found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


@pytest.mark.parametrize("letters, longest", [("ab", 9), ("aé", 7), ("abcdefgh", 7), ("aÀÿz", 8)])
def test_groups_equal_comparing_all_pairs(spark, letters, longest, monkeypatch):
    monkeypatch.setattr(variants, "BUCKET_WORDS", 700)
    monkeypatch.setattr(variants, "BLOCK", 97)
    draw = random.Random(letters)
    counts = {"".join(draw.choices(letters, k=draw.randint(5, longest))): draw.choice([3, 3, 6, 7, 12, 40]) for _ in range(500)}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert _found(variants.variant_groups(words)) == _expected(counts)


def test_very_long_words(spark):
    counts = {"x" * 5000: 3, "x" * 5001: 6, "x" * 2500 + "y" + "x" * 2500: 20, "short": 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert _found(variants.variant_groups(words)) == _expected(counts)


def test_letters_lost_in_documents(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdeÉéñXY", k=draw.randint(1, 8))) for _ in range(60)]
    texts = [" ".join(draw.choices(words, k=300)) + draw.choice([".", " × 12÷3", "\n\u212a\u0130"]) for _ in range(60)] + [None, "", "1 2", "A" * 40_000]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts + texts[:3])], "doc_id bigint, text string, word string")
    counts = Counter()
    for i, text in enumerate(texts + texts[:3]):
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = variants.vocabulary(variants.drop_letters(variants.word_runs(docs), 97))
    assert {r.word: r.n for r in found.collect()} == counts
    assert _found(variants.variant_groups(found)) == _expected(counts)


def test_no_words(spark):
    assert variants.variant_groups(spark.createDataFrame([], "word string, n bigint")).count() == 0
    with pytest.raises(ValueError):
        variants.variant_groups(spark.createDataFrame([], "word string, n bigint"), ratio=1)
