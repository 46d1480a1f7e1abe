"""A ledger of text quality rules: every rule is evaluated once, policies are applied later.

`rule_ledger` reads the texts once and stores, for each document, its measurements and one failure
bit for each rule. A policy is a named, versioned set of rules, that is, a bitmask. Applying one,
or asking what a policy would do without one of its rules, takes bit operations on the ledger and
no further look at the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm import kernels
from relgate.llm.labels import text_slices

REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_stutters")

# A document fails a rule if its condition holds. The bit is the rule's place in this list, so
# new rules go to the end and stored ledgers stay readable.
RULES = {
    "few_words": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 60 * n_letters",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
    "stutter": "100 * n_stutters > 30 * n_words",
}
BASE = ("few_words", "repeated_phrases")
POLICIES = {
    "base-1": BASE,
    "standard-1": (*BASE, "symbols", "repeated_lines", "capitals"),
    "standard-2": tuple(RULES),
}
POLICY = "standard-2"

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
CAPITALS = np.isin(np.arange(256), [*range(65, 91)])


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[offsets])


def _repeats(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once in their row, and which of these are not the first."""
    order = np.lexsort((keys, row))
    same = (keys[order][1:] == keys[order][:-1]) & (row[order][1:] == row[order][:-1])
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    several[order[1:][same]] = True
    several[order[:-1][same]] = True
    return several, later


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All measurements of each text."""
    data, offsets = kernels.text_bytes(texts, b"\n")
    rows = len(offsets) - 1
    starts, ends, row = kernels.find_words(data, offsets)
    words = kernels.hash_ranges(data, starts, ends)
    n = max(0, len(words) - REPEAT_WINDOW + 1)
    at = np.flatnonzero(row[:n] == row[REPEAT_WINDOW - 1 :]) if n else np.zeros(0, np.int64)
    windows = kernels.hash_windows(words, REPEAT_WINDOW)[at] if n else np.zeros(0, np.uint64)
    several, _ = _repeats(windows, row[at])
    stutters = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    repeated = kernels.covered(at[several], REPEAT_WINDOW, len(words))
    stops = np.flatnonzero(data == 10)
    begins = np.concatenate([[0], stops[:-1] + 1]).astype(np.int64)[: len(stops)]
    filled = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops = begins[filled], stops[filled]
    line_row = np.searchsorted(offsets, begins, "right") - 1
    _, later = _repeats(kernels.hash_ranges(data, begins, stops), line_row)
    characters = ~kernels.BLANK[data] & ((data & 0xC0) != 0x80)
    found = (
        np.bincount(row, minlength=rows), _per_text(characters, offsets), _per_text(SYMBOLS[data], offsets),
        np.bincount(line_row[later], minlength=rows), np.bincount(row[repeated], minlength=rows),
        np.bincount(line_row, minlength=rows), _per_text(LETTERS[data], offsets), _per_text(CAPITALS[data], offsets),
        np.bincount(row[1:][stutters], minlength=rows),
    )
    return {name: values.astype(np.int64) for name, values in zip(MEASURES, found)}


def rule_mask(rules: tuple[str, ...] | list[str]) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in rules)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, all measurements and `failures`, the bits of the rules that each document fails.

    One row for each input row. A null text has no words; an empty table gives an empty ledger.
    Columns beside doc_id and text are ignored.
    """

    def read(batches):
        for batch in batches:
            for part in text_slices(batch):
                found = measure(part["text"])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, found.values())], ["doc_id", *found])

    texts = docs.selectExpr("cast(doc_id as bigint) as doc_id", "cast(text as string) as text")
    measured = texts.mapInArrow(read, "doc_id bigint, " + ", ".join(f"{m} bigint" for m in MEASURES))
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)) for k, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("bigint"))


def passes(policy: str | tuple[str, ...] | list[str]) -> Column:
    """Whether a row of a ledger passes a policy, given by name or as a list of rules."""
    mask = rule_mask(POLICIES[policy] if isinstance(policy, str) else policy)
    return F.col("failures").bitwiseAND(F.lit(mask)) == 0


def ablations(ledger: DataFrame, policy: str = POLICY) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many the policy would keep
    in addition without it. Equal failure bits are counted first, so few rows are compared."""
    rules = POLICIES[policy]
    mask = rule_mask(rules)
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures")).agg(F.count("*").alias("n"))
    named = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).cast("bigint").alias("bit")) for r in rules]))
    return (
        counts.withColumn("_rule", named)
        .select("_rule.*", "failures", "n")
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("failures") == F.col("bit"), F.col("n"))), F.lit(0)).alias("failed_alone"),
        )
    )


def rule_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Measurements of all documents in `path` and the verdict of the current policy."""
    ledger = rule_ledger(spark.read.parquet(f"{path.rstrip('/')}/documents.parquet"))
    return ledger.select(
        "doc_id", *MEASURES[:5], (~passes("base-1")).alias("base_failed"), passes(POLICY).alias("kept"), "failures"
    )
