"""The filter audit against removing documents one filter at a time. All texts are made up."""

import re
from itertools import permutations

from relgate.llm import filter_audit

WORD = r"[^\x20\x09-\x0D]+"


def _rows():
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [
        plain, plain, "short", "", None, " \t\n", "UPPER CASE", "a # b", plain + " $", "same " * 200, plain.upper(), "x" * 70_000,
        " ".join(f"{chr(97 + i % 26)}{i % 80}" for i in range(100)), "É" * 9 + "A", "É" * 8 + "A", "\x1f " + plain, plain, "short", "UPPER CASE",
    ]
    langs = ["en", "de", None, ""]
    return [(100 - 3 * i if i % 2 else 3 * i, t, langs[i % 4], "extra", i) for i, t in enumerate(texts * 2)]


def _fails(doc_id, text, first):
    text = text or ""
    words = re.findall(WORD, text)
    found = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": first[text] < doc_id,
    }
    return {f for f, failed in found.items() if failed}


def test_audit_equals_removal_step_by_step(spark):
    rows = [r for n, r in enumerate(_rows()) if r[0] not in {x[0] for x in _rows()[:n]}]
    labels = [(d, d % 2, (d % 3 == 0) + 0) for d, *_ in rows if d % 5] + [(9999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, part string, n int").repartition(5)
    table = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", doc_id)
    good, toxic = {d for d, q, _ in labels if q}, {d for d, _, t in labels if t}
    fails = {d: _fails(d, t, first) for d, t, *_ in rows}
    parts = {}
    for d, _, lang, *_ in rows:
        parts.setdefault(lang or "", []).append(d)
    want, total = {}, {}
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in fails[d]]
                left = [d for d in left if name not in fails[d]]
                failing = [d for d in ids if name in fails[d]]
                alone = sum(fails[d] == {name} for d in ids)
                want[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), alone, len(good & set(gone)), len(toxic & set(gone))
                ]
                total[part, name] = total.get((part, name), 0) + len(gone)
    for (part, order, step), row in want.items():
        row.append(total[part, order[step - 1]])
    found = filter_audit.audit(filter_audit.failure_counts(docs, table)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == want and len(found) == len(want)


def test_copies_of_one_document_row_are_originals(spark):
    # The row of document 1 comes twice; neither copy has an earlier one. Document 2 has.
    docs = spark.createDataFrame([(1, "t", "en"), (1, "t", "en"), (2, "t", "de"), (None, "t", "en")], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = {(r.part, r.failures): (r.n, r.good, r.toxic) for r in filter_audit.failure_counts(docs, labels).collect() if r.n}
    assert found == {("en", 1): (2, 2, 0), ("en", 17): (1, 0, 0), ("de", 17): (1, 0, 0)}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failure_counts(docs, labels)).count() == 0
