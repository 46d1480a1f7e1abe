import os

import pytest
from pyspark.sql import functions as F
from relgate.streaming import streaming_sql as sql
from relgate.streaming import subscriptions as subs
from tests.oracle import assert_same


def _split_copy(spark, src, dst, name, order, parts):
    """Lay the table out as several files, in the given arrival order, plus its siblings."""
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet") and f != f"{name}.parquet":
            os.symlink(f"{src}/{f}", f"{dst}/{f}")
    df = spark.read.parquet(f"{src}/{name}.parquet").orderBy(order)
    df.repartitionByRange(parts, order).write.parquet(f"{dst}/{name}.parquet")
    return dst


def test_group_state_matches_sql(spark, odd):
    assert_same(subs.group_state_from_history(spark, odd), sql.GROUP_STATE_FROM_HISTORY_SQL, odd)


def test_daily_counts_match_sql(spark, odd):
    assert_same(subs.daily_subscription_counts(spark, odd), sql.DAILY_SUBSCRIPTION_COUNTS_SQL, odd)


def test_group_state_independent_of_arrival_and_restart(spark, odd, scratch):
    # Newest dates arrive first, over several micro-batches, with a restart in between.
    folder = _split_copy(spark, odd, f"{scratch}/late_log", "subscription_history", F.col("date").desc(), 5)
    state = f"{scratch}/late_state"
    first = subs.group_state_from_history(spark, folder, state_dir=state, files_per_batch=1)
    again = subs.group_state_from_history(spark, folder, state_dir=state, files_per_batch=1)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    assert_same(again, sql.GROUP_STATE_FROM_HISTORY_SQL, odd)
    counts = subs.daily_subscription_counts(spark, folder, state_dir=f"{scratch}/late_counts", files_per_batch=1)
    assert_same(counts, sql.DAILY_SUBSCRIPTION_COUNTS_SQL, odd)


def _batches(state_dir):
    return len([f for f in os.listdir(f"{state_dir}/_checkpoint/commits") if f.isdigit()])


def test_group_state_takes_small_files_together(spark, odd, scratch):
    folder = _split_copy(spark, odd, f"{scratch}/log_backlog", "subscription_history", F.col("id"), 4)
    state = subs.group_state_from_history(spark, folder, state_dir=f"{scratch}/state_together")
    assert _batches(f"{scratch}/state_together") == 1
    assert_same(state, sql.GROUP_STATE_FROM_HISTORY_SQL, odd)


def test_daily_counts_take_small_files_together(spark, odd, scratch):
    folder = _split_copy(spark, odd, f"{scratch}/counts_backlog", "subscription_history", F.col("id"), 4)
    counts = subs.daily_subscription_counts(spark, folder, state_dir=f"{scratch}/counts_together")
    assert _batches(f"{scratch}/counts_together") == 1
    assert_same(counts, sql.DAILY_SUBSCRIPTION_COUNTS_SQL, odd)
