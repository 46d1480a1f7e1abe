"""How five text filters interact: what each removes in every order, and its fair share.

Every document gets one bit for each filter it fails. All that follows needs only the number of
documents with each combination of bits. A *coalition* of filters removes the documents that fail
at least one of them; its potential is that number plus the potentials of the coalitions with one
filter less, divided by its size. A filter's Shapley value, the mean number of documents it removes
over all orders, is the potential of all filters minus that of the others. The steps of an order
are differences between the coalitions it passes through.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
BLANKS = r"[\x20\x09-\x0D]+"
ALL = (1 << len(FILTERS)) - 1


def text_failures(text: Column) -> Column:
    """The bits of the filters that look at a text alone; a null text counts as empty.

    A: under 100 words. B: fewer than 80 distinct words for every 100. C: more than one character in
    ten is from A to Z. D: a character of #$%&*| occurs.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failures, n, good and toxic: documents of each language by the filters they fail.

    Filter E fails every document whose text an earlier document (smaller doc_id) of the table has,
    in whatever language; a missing doc_id counts as the largest. good and toxic count labels with
    quality 1 and toxic 1; of several labels of a document the larger one holds. Documents are counted
    by text before copies meet, so a text that very many of them share costs one row for each language
    and label, not one for each copy.
    """
    of_doc = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias("text_hash"),
        text_failures(F.col("text")).alias("failures"),
    )
    kind = ["text_hash", "part", "failures", "good", "toxic"]
    labelled = texts.join(of_doc, "doc_id", "left").withColumns(
        {"doc_id": F.coalesce("doc_id", F.lit((1 << 63) - 1))} | {c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")}
    )
    rows = labelled.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    copies = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    least = F.min("first.doc_id").over(Window.partitionBy("text_hash"))
    copies = copies.withColumn("originals", F.when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0))
    either = F.array(
        F.struct(F.col("failures"), F.col("originals").alias("n")),
        F.struct((F.col("failures") + 16).alias("failures"), (F.col("n") - F.col("originals")).alias("n")),
    )
    split = copies.select("part", "good", "toxic", F.explode(either).alias("row")).select("part", "good", "toxic", "row.*")
    return split.groupBy("part", "failures").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def _removed(count: str) -> Column:
    """What each coalition removes: an array by its bits."""
    sums = [F.sum(F.when(F.col("failures").bitwiseAND(F.lit(s)) != 0, F.col(count)).otherwise(0)) for s in range(ALL + 1)]
    return F.array(*sums)


def _members(coalition: int) -> list[int]:
    return [k for k in range(len(FILTERS)) if coalition >> k & 1]


def with_potentials(parts: DataFrame) -> DataFrame:
    """Add the potential of every coalition, times the factorial of its size to stay whole.

    For a coalition of size s: potential * s! = removed * (s - 1)! + the same of all coalitions with
    one filter less.
    """
    for size in range(1, len(FILTERS) + 1):
        level = {}
        for coalition in range(1, ALL + 1):
            members = _members(coalition)
            if len(members) == size:
                smaller = [F.col(f"potential_{coalition ^ 1 << k}") for k in members] if size > 1 else []
                level[f"potential_{coalition}"] = sum(smaller, F.get("removed", F.lit(coalition)) * factorial(size - 1))
        parts = parts.withColumns(level)
    return parts


def _steps() -> Column:
    """Every step of every order: its filter, and the coalitions before and after it."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[k] for k in order), 0
        for number, k in enumerate(order, 1):
            fields = {"step": number, "filter": k, "own": 1 << k, "before": before, "after": before | 1 << k}
            steps.append(f"named_struct('filter_order', '{name}', {', '.join(f"'{f}', {v}" for f, v in fields.items())})")
            before |= 1 << k
    return F.expr(f"array({', '.join(steps)})")


def audit(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from `failure_counts`.

    kept and removed count the documents after and in the step; redundant those that fail its filter
    but were removed before, unique_fails those that fail no other. good_lost and toxic_lost count the
    labelled ones removed in the step. shapley is what its filter removes, summed over all orders.
    """
    parts = counts.groupBy("part").agg(
        F.sum("n").alias("total"), _removed("n").alias("removed"), _removed("good").alias("good"), _removed("toxic").alias("toxic")
    )
    parts = with_potentials(parts)
    n = len(FILTERS)
    shapley = F.array(*(F.col(f"potential_{ALL}") - n * F.col(f"potential_{ALL ^ 1 << k}") for k in range(n)))
    steps = parts.select("part", "total", "removed", "good", "toxic", shapley.alias("shapley"), F.explode(_steps()).alias("s"))
    own, before, after = (F.col(f"s.{c}") for c in ("own", "before", "after"))

    def step(table: str) -> Column:
        return F.get(table, after) - F.get(table, before)

    return steps.select(
        "part",
        "s.filter_order",
        "s.step",
        (F.col("total") - F.get("removed", after)).alias("kept"),
        step("removed").alias("removed"),
        (F.get("removed", own) - step("removed")).alias("redundant"),
        (F.get("removed", F.lit(ALL)) - F.get("removed", F.lit(ALL).bitwiseXOR(own))).alias("unique_fails"),
        step("good").alias("good_lost"),
        step("toxic").alias("toxic_lost"),
        F.get("shapley", F.col("s.filter")).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, path: str) -> DataFrame:
    """The audit of all documents in `path` by language."""
    docs, labels = (spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet") for name in ("documents", "labels"))
    return audit(failure_counts(docs, labels))
