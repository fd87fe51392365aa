"""Rule induction of a short decision list to replace the hand-tuned risk tiers."""

from itertools import chain, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    length,
    lit,
    when,
)

from ledgerscope.functions.money import percent
from ledgerscope.functions.records import any_of
from ledgerscope.schemas import TRANSACTION_TYPES
from ledgerscope.sources.scratch import materialize_measuring

# Candidate predicates, grouped by feature. A rule uses at most one predicate per group.
CANDIDATE_PREDICATES = {
    "type": (
        "type IN ('TRANSFER', 'CASH_OUT')",
        *[f"type = '{name}'" for name in TRANSACTION_TYPES],
    ),
    "amount": tuple(
        f"amount > {digit * 10**power}"
        for power, digit in product(range(4, 7), (1, 2, 5))
    ),
    "sender": (
        "balance_orig_before > 0 AND balance_orig_after = 0",
        *[
            f"amount > {share} * balance_orig_before"
            for share in ("0.25", "0.5", "0.75", "0.9")
        ],
    ),
    "recipient": ("balance_dest_before = 0", "balance_dest_before < amount"),
}

# The minimum fraud rate that justifies assigning rows to each tier. A rule's gain is the number
# of fraud cases it matches in excess of that rate.
BREAK_EVEN_RATES = {"HIGH": 0.3, "MEDIUM": 0.03}
# A rule is kept only if its gain reaches both this many cases and this share of all fraud.
MIN_GAIN = 3
MIN_GAIN_SHARE = 0.01


class Rule(NamedTuple):
    """A SQL condition on a ledger row, and the tier it assigns if no earlier rule matches."""

    condition: str
    risk_tier: str


def learn_rules(transactions: DataFrame, rules_per_tier: int = 3) -> list[Rule]:
    """Learn rules by sequential covering, repeatedly picking the best rule for the uncovered rows.

    One pass aggregates the ledger to counts per combination of matched predicates (at most a few
    thousand rows), and the search reads only those. The list ends with a catch-all LOW rule.
    """
    aliases = {
        pred: f"test_{i}"
        for i, pred in enumerate(chain(*CANDIDATE_PREDICATES.values()))
    }
    # The predicates a row matches in each group. The empty string leaves the group unconstrained.
    matched_predicates = {
        group: array_compact(array(lit(""), *[when(col(aliases[p]), p) for p in preds]))
        for group, preds in CANDIDATE_PREDICATES.items()
    }
    counts, total_frauds = materialize_measuring(
        transactions.groupBy(
            *[expr(f"({p}) IS TRUE").alias(name) for p, name in aliases.items()]
        )
        .agg(count("*").alias("rows"), count_if("is_fraud").alias("frauds"))
        .withColumns(matched_predicates),
        coalesce(F.sum("frauds"), lit(0)),
    )
    min_gain = max(MIN_GAIN, MIN_GAIN_SHARE * total_frauds)

    rules = []
    for tier, break_even_rate in BREAK_EVEN_RATES.items():
        for _ in range(rules_per_tier):
            best = _find_best_rule(counts, break_even_rate)
            if best is None or best["gain"] < min_gain:
                break
            rules.append(
                Rule(
                    " AND ".join(
                        best[group] for group in CANDIDATE_PREDICATES if best[group]
                    ),
                    tier,
                )
            )
            counts = counts.filter(
                any_of(
                    ~array_contains(group, best[group])
                    for group in CANDIDATE_PREDICATES
                )
            )
    return [*rules, Rule("TRUE", "LOW")]


def learned_tier(rules: list[Rule]) -> Column:
    """Return the risk tier of the first rule that matches each row."""
    return coalesce(*[when(expr(rule.condition), rule.risk_tier) for rule in rules])


def evaluate_rules(
    rules: list[Rule], transactions: DataFrame, split_step: int
) -> DataFrame:
    """Count rows and fraud by first matching rule, for train (before `split_step`) and test."""
    first_matching_rule = coalesce(
        *[
            when(expr(rule.condition), lit(rule_no))
            for rule_no, rule in enumerate(rules, start=1)
        ]
    )
    is_fraud = col("is_fraud")
    is_test = col("step") >= split_step
    conditions, tiers = zip(*rules, strict=True)
    cumulative_frauds = F.sum("test_frauds").over(Window.orderBy("rule_no"))
    total_frauds = F.sum("test_frauds").over(Window.partitionBy())
    count_filters = {
        "train_rows": ~is_test,
        "train_frauds": ~is_test & is_fraud,
        "test_rows": is_test,
        "test_frauds": is_test & is_fraud,
    }
    return (
        transactions.groupBy(first_matching_rule.alias("rule_no"))
        .agg(
            *[
                count_if(predicate).alias(name)
                for name, predicate in count_filters.items()
            ]
        )
        .select(
            "rule_no",
            element_at(lit(list(conditions)), col("rule_no")).alias("condition"),
            element_at(lit(list(tiers)), col("rule_no")).alias("risk_tier"),
            *count_filters,
            percent(col("test_frauds"), col("test_rows"), 2).alias(
                "test_fraud_rate_pct"
            ),
            percent(cumulative_frauds, total_frauds, 2).alias("test_recall_so_far_pct"),
        )
        .orderBy("rule_no")
    )


def _find_best_rule(counts: DataFrame, break_even_rate: float) -> Row | None:
    """Return the highest-gain rule's predicate per group and `gain`; ties go to the shortest."""
    for group in CANDIDATE_PREDICATES:
        counts = counts.withColumn(group, explode(group))
    rule_text = concat(*CANDIDATE_PREDICATES)
    return (
        counts.filter(rule_text != "")
        .groupBy(*CANDIDATE_PREDICATES)
        .agg((F.sum("frauds") - F.sum("rows") * break_even_rate).alias("gain"))
        .orderBy(desc("gain"), length(rule_text), rule_text)
        .first()
    )
