"""Mixing sources to target weights through a tree of domains, languages and sources.

A token budget flows from the root to the leaves. At every node it is shared among the children by
weight; a child that cannot use its share (it has too few tokens, even when repeated) passes the
rest to its siblings, and only what a whole family cannot use reaches the families beside it.
Each leaf then takes whole epochs and the first part of one more, in an order drawn anew for each
epoch. The part ends at the document boundary nearest to the budget, so long documents are as likely
to be drawn as short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgate.llm.tables import write_once

LEVELS = ("domain", "lang", "source")
SEED = 17
SHARE = 0.8
MAX_EPOCHS = 3
SLICES = 4096
# Weights by level; keys that are not listed weigh `OTHER_WEIGHT`.
WEIGHTS = {"lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
OTHER_WEIGHT = 1.0

BLANKS = r"[\x20\x09-\x0D]+"


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    known = weights.get(level, {})
    weight = F.lit(OTHER_WEIGHT)
    for key, value in known.items():
        weight = F.when(F.col(level) == key, F.lit(float(value))).otherwise(weight)
    return weight


def in_tree(docs: DataFrame, domains: DataFrame | None = None) -> DataFrame:
    """docs with the keys of the tree, each an empty string where it is missing.

    domains (source, domain) says which domain a source belongs to; sources it doesn't name, and all
    sources without it, share the domain without a name.
    """
    docs = docs.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source")})
    if domains is None:
        return docs.withColumn("domain", F.lit(""))
    named = write_once(domains.groupBy("source").agg(F.min("domain").alias("domain")).dropna(), "domains")
    return docs.drop("domain").join(named, "source", "left").withColumn("domain", F.coalesce("domain", F.lit("")))


def token_ledger(docs: DataFrame, domains: DataFrame | None = None) -> DataFrame:
    """doc_id, the keys of the tree and n_tokens (words) of every document; texts without words, and
    null ones, have none."""
    words = F.size(F.array_remove(F.split(F.col("text").cast("string"), BLANKS), ""))
    tokens = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", "source", F.coalesce(words, F.lit(0)).cast("bigint").alias("n_tokens"))
    return in_tree(tokens, domains).select("doc_id", *LEVELS, "n_tokens")


def leaf_budgets(
    leaves: DataFrame, total: Column, weights: dict[str, dict[str, float]] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """The token budget of each leaf (level keys, available) under a total budget.

    Among siblings with capacities c and weights w, in order of c / w, each one's level is the
    budget left by those before it over the weight left. The highest level holds for all: every
    child gets the lesser of its capacity and its weight times that level.
    """
    tree = leaves.withColumn("capacity", F.col("available") * F.lit(float(max_epochs)))
    budget = None
    for depth, level in enumerate(LEVELS):
        parents, keys = list(LEVELS[:depth]), list(LEVELS[: depth + 1])
        nodes = tree.groupBy(*keys).agg(F.sum("capacity").alias("c")).withColumn("w", _weight(level, weights))
        nodes = nodes.join(budget, parents) if budget is not None else nodes.withColumn("budget", total.cast("double"))
        family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
        before = family.orderBy(F.col("c") / F.col("w"), level).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("c").over(before), F.lit(0.0))
        weight_left = F.sum("w").over(family) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
        level_of = nodes.withColumn("_level", left / F.greatest(weight_left, F.lit(1e-12)))
        budget = level_of.withColumn("_level", F.max("_level").over(family)).select(
            *keys, F.least(F.col("c"), F.col("w") * F.col("_level")).alias("budget")
        )
    return leaves.join(budget, list(LEVELS))


def _place(epoch: Column, seed: int) -> Column:
    """A document's place in the order of an epoch: its slice of the order, then its place within."""
    draw = F.xxhash64(F.lit(seed), epoch, "doc_id")
    return F.struct(F.pmod(draw, F.lit(SLICES)).cast("int").alias("slice"), draw.alias("draw"), "doc_id")


def draw_plan(
    ledger: DataFrame, share: float = SHARE, weights: dict[str, dict[str, float]] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS, seed: int = SEED,
) -> DataFrame:
    """For each leaf the whole epochs it takes, and where in the next one it stops.

    `slice` is the slice of the order that the budget ends in, and `stop` the place of the last document
    taken from it. Tokens are summed by slice first, so only the documents of that one slice, a small
    part of a leaf, are ever put in order.
    """
    keys = list(LEVELS)
    leaves = ledger.groupBy(*keys).agg(F.sum("n_tokens").alias("available")).filter("available > 0")
    total = F.lit(share) * ledger.select(F.coalesce(F.sum("n_tokens"), F.lit(0))).scalar()
    plan = write_once(
        leaf_budgets(leaves, total, weights, max_epochs)
        .withColumn("epochs", F.floor(F.col("budget") / F.col("available") + 1e-9).cast("int"))
        .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("available"), F.lit(0.0)))
        .select(*keys, "epochs", "rest"),
        "epochs",
    )
    placed = ledger.join(plan, keys).withColumn("place", _place(F.col("epochs") + 1, seed)).withColumn("slice", F.col("place.slice"))
    sums = placed.groupBy(*keys, "slice").agg(F.sum("n_tokens").alias("n"), F.first("rest").alias("rest"))
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("slice"))
    last = sums.withColumn("upto", upto).filter("upto > rest").groupBy(*keys).agg(
        F.min("slice").alias("slice"), F.min(F.col("upto") - F.col("n")).alias("before")
    )
    last = write_once(last, "last-slices")
    # Up to the document whose middle lies within the budget: that boundary is the nearest one.
    middle = F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*keys).orderBy("place")) - F.col("n_tokens") / 2
    stops = placed.join(last, [*keys, "slice"]).withColumn("middle", middle).filter("middle <= rest").groupBy(*keys).agg(F.max("place").alias("stop"))
    return write_once(plan.join(last.select(*keys, "slice"), keys, "left").join(stops, keys, "left").select(*keys, "epochs", "slice", "stop"), "draw")


def _in_part(seed: int) -> Column:
    """Whether a document lies in the part of an epoch that its leaf takes."""
    place = _place(F.col("epochs") + 1, seed)
    return F.coalesce((place["slice"] < F.col("slice")) | (place <= F.col("stop")), F.lit(False))


def select_tokens(
    ledger: DataFrame, share: float = SHARE, weights: dict[str, dict[str, float]] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS, seed: int = SEED,
) -> DataFrame:
    """The documents of the mixture: the rows of a ledger with their epoch, once for each epoch.

    The total budget is `share` of the ledger's tokens; each leaf meets its part to within half a
    document. Documents without tokens come along where their place is taken. Rows with one doc_id stay
    together. An empty ledger gives an empty result.
    """
    drawn = ledger.join(draw_plan(ledger, share, weights, max_epochs, seed), list(LEVELS))
    epochs = F.sequence(F.lit(1), F.lit(max_epochs + 1))
    taken = F.filter(epochs, lambda e: (e <= F.col("epochs")) | ((e == F.col("epochs") + 1) & F.col("in_part")))
    return drawn.withColumn("in_part", _in_part(seed)).select("doc_id", *LEVELS, "n_tokens", F.explode(taken).alias("epoch"))


def mix_documents(
    docs: DataFrame, share: float = SHARE, weights: dict[str, dict[str, float]] = WEIGHTS,
    domains: DataFrame | None = None, seed: int = SEED,
) -> DataFrame:
    """The documents of a mixture without repetition, with all their columns.

    Null and empty texts have no tokens and come along where their place is taken. Rows without a
    doc_id have one place together in each leaf. Texts are only filtered, never shuffled.
    """
    plan = draw_plan(write_once(token_ledger(docs, domains), "ledger"), share, weights, 1, seed)
    keys = {c: f"leaf_{c}" for c in LEVELS}
    leaf = in_tree(docs.select("doc_id", "lang", "source", F.struct("*").alias("row")), domains).withColumnsRenamed(keys)
    leaf = leaf.withColumn("doc_id", F.col("doc_id").cast("bigint")).join(plan.withColumnsRenamed(keys), list(keys.values()))
    return leaf.filter((F.col("epochs") > 0) | _in_part(seed)).select("row.*")
