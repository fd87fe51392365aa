"""Test that each estimate is within its stated error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product
from statistics import median

from pyspark.sql.functions import col

from ledgerscope.check_sql import get_check_sql
from ledgerscope.operators.bloom import BloomFilter
from ledgerscope.operators.similarity import find_similar_sets
from ledgerscope.plans.sketches import queries, traffic
from ledgerscope.plans.sketches.sampling import sample_for_review
from ledgerscope.sources.tables import read_ledger
from tests.builders import read_rows, collect_tuples
from tests.comparison import assert_same_rows, run_sql


def get_day(row):
    return int(row["step"] / 24) + 1


def test_active_senders(spark, folder):
    senders = defaultdict(list)
    for row in read_rows(folder, "txn_ledger"):
        senders[get_day(row)].append(row["name_orig"])
    result = collect_tuples(queries.approx_active_senders(spark, folder))
    assert {day: txn_count for day, txn_count, *_ in result} == {
        d: len(s) for d, s in senders.items()
    }
    for day, _, *estimates in result:
        for window_days, estimate in zip((1, 7, 2**32), estimates, strict=True):
            exact = len(
                {
                    name
                    for d in senders
                    if day - window_days < d <= day
                    for name in senders[d]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sender_sketches_merge_across_loads(spark, data_dir):
    sketches_df = traffic.daily_sender_sketches(
        read_ledger(spark, data_dir).filter("step = 10")
    )
    single = traffic.estimate_active_senders(sketches_df).first()
    merged = traffic.estimate_active_senders(sketches_df.union(sketches_df)).first()
    assert merged.daily_transactions == 2 * single.daily_transactions
    assert merged.day_senders == single.day_senders


def test_amount_percentiles(spark, folder):
    groups = defaultdict(list)
    for row in sorted(read_rows(folder, "txn_ledger"), key=lambda row: row["amount"]):
        groups[get_day(row), row["type"]].append(row["amount"])
    result = collect_tuples(queries.approx_amount_percentiles(spark, folder))
    assert {(day, txn_type): n for day, txn_type, n, *_ in result} == {
        k: len(v) for k, v in groups.items()
    }
    for day, txn_type, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect_left(groups[day, txn_type], estimate) + 1
            max_rank = bisect_right(groups[day, txn_type], estimate)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_amount_percentiles_when_group_exceeds_sketch_capacity(spark):
    row_count = 2_000_000
    df = spark.range(1, row_count + 1).selectExpr(
        "1 AS step", "'DEBIT' AS type", "CAST(id AS DECIMAL(18, 2)) AS amount"
    )
    estimates = traffic.estimate_amount_percentiles(df).first()[-3:]
    for quantile, rank in zip((0.5, 0.95, 0.99), estimates, strict=True):
        assert abs(int(rank) - quantile * row_count) <= 0.002 * row_count


def test_busiest_accounts(spark, folder):
    rows = read_rows(folder, "txn_ledger")
    counts = Counter(
        (side, r[f"name_{side.lower()}"]) for r in rows for side in ("ORIG", "DEST")
    )
    result = collect_tuples(queries.approx_busiest_accounts(spark, folder))
    assert {key for key, n in counts.items() if n >= 0.002 * len(rows)} <= {
        r[:2] for r in result
    }
    for side, account, estimate, total in result:
        assert total == len(rows) and counts[side, account] >= 0.001 * total
        assert abs(estimate - counts[side, account]) <= 0.001 * total


def test_busiest_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(500_000).selectExpr(
        "if(id % 500 = 0, 'just busy enough', string(id)) AS name_orig",
        "if(id < 499, 'just too quiet', string(id)) AS name_dest",
    )
    ((side, account, estimate, _),) = collect_tuples(
        traffic.estimate_busiest_accounts(df)
    )
    assert (side, account) == ("ORIG", "just busy enough") and abs(
        estimate - 1000
    ) <= 500


def test_fraud_screen(spark, folder):
    ledger = read_rows(folder, "txn_ledger")
    feed = read_rows(folder, "txn_feed")
    watchlist = {
        row["name_dest"]
        for row in ledger
        if row["is_fraud"] and row["type"] == "TRANSFER"
    }
    result = collect_tuples(queries.approx_fraud_screen(spark, folder))
    assert sorted(row[0] for row in result) == sorted(row["record_id"] for row in feed)
    assert all(flagged is True for _, name, flagged in result if name in watchlist)
    assert all(flagged is False for _, name, flagged in result if name is None)
    assert len({name for _, name, flagged in result if flagged} - watchlist) <= 5


def test_bloom_filter_error_rate(spark):
    names_df = spark.range(250_000).select(col("id").cast("string").alias("name"), "id")
    bloom_filter = BloomFilter.build(names_df.filter("id < 50000"), "name")
    positives_df = bloom_filter.probe(names_df, "name", "raised", ["id"]).filter(
        "raised"
    )
    assert positives_df.filter("id < 50000").count() == 50_000
    assert positives_df.filter("id >= 50000").count() < 0.002 * 200_000


def test_similar_sets_of_unequal_sizes_at_threshold(spark):
    """Members unique to one set of a pair are the rarest, the worst case for prefix filtering."""
    sets = {}
    for size, y_only in product((5, 7, 14, 16, 17, 48, 49), range(22)):
        for x_only in (0, size * 3 // 17):
            pair_id, common = f"{size}-{y_only}-{x_only}", range(size - x_only)
            sets[f"{pair_id} x"] = {
                f"{pair_id}/{n}" for n in [*common, *range(-x_only, 0)]
            }
            sets[f"{pair_id} y"] = {
                f"{pair_id}/{n}" for n in [*common, *range(size, size + y_only)]
            }
    expected = [
        (x, y, len(sets[x] & sets[y]))
        for x, y in combinations(sorted(sets), 2)
        if min(len(sets[x]), len(sets[y])) >= 5
        and 10 * len(sets[x] & sets[y]) >= 7 * len(sets[x] | sets[y])
    ]
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    pairs_df = find_similar_sets(
        spark.createDataFrame(rows, ["owner", "member"]), Fraction(7, 10), 5
    )
    assert_same_rows(pairs_df.drop("similarity").collect(), expected)


def test_review_sample(spark, folder):
    unflagged = run_sql(folder, get_check_sql("graded_ledger")).filter(
        "NOT is_flagged_fraud"
    )
    amounts_by_tier = defaultdict(dict)
    for tier, row_id, amount in unflagged.select("risk_tier, id, amount").fetchall():
        amounts_by_tier[tier][row_id] = amount
    sample = queries.review_sample(spark, folder).collect()
    assert len(sample) == sum(
        min(500, len(amounts)) for amounts in amounts_by_tier.values()
    )
    for tier, amounts in amounts_by_tier.items():
        tier_sample = {row.id: row for row in sample if row.risk_tier == tier}
        assert len(tier_sample) == min(500, len(amounts))
        for row in tier_sample.values():
            assert row[1:] == (
                amounts[row.id],
                tier,
                len(amounts),
                len(amounts) / len(tier_sample),
            )
        median_id = median(amounts)
        assert (
            0.4
            <= sum(row_id <= median_id for row_id in tier_sample) / len(tier_sample)
            <= 0.6
        )


def test_seeded_sample_is_deterministic_regardless_of_row_order(spark, data_dir):
    ledger_df = read_ledger(spark, data_dir)
    sample = set(collect_tuples(sample_for_review(ledger_df)))
    assert (
        set(collect_tuples(sample_for_review(ledger_df.repartition(5, "amount"))))
        == sample
    )
    assert set(collect_tuples(sample_for_review(ledger_df, seed=1))) != sample
