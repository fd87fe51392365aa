"""Test the network jobs against single-machine reference implementations."""

from collections import Counter, defaultdict, deque
from itertools import combinations
from pathlib import Path
from unittest.mock import Mock

import pytest

from ledgerscope.check_sql import get_check_sql
from ledgerscope.operators import spreading
from ledgerscope.operators.clustering import connected_components
from ledgerscope.plans.network import groups, losses, queries, reach, round_trips
from tests.builders import (
    collect_as_text,
    make_ledger_df,
    read_rows,
    make_transfer,
    collect_tuples,
    make_txn,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import write_tables


def read_non_self_transfers(folder):
    rows = read_rows(folder, "txn_ledger")
    return [
        r for r in rows if r["type"] == "TRANSFER" and r["name_orig"] != r["name_dest"]
    ]


def test_connected_components_on_long_chains(spark):
    edges_df = spark.createDataFrame(
        [(n, n + 1) for n in range(2000) if n != 700], "a int, b int"
    )
    sizes = Counter(
        component for _, component in collect_tuples(connected_components(edges_df))
    )
    assert sorted(sizes.values()) == [701, 1300]


def test_flow_rank_matches_power_iteration(spark, folder):
    transfers = [r for r in read_non_self_transfers(folder) if r["amount"] > 0]
    outflow = Counter()
    for row in transfers:
        outflow[row["name_orig"]] += row["amount"]
    accounts = {
        row[column] for row in transfers for column in ("name_orig", "name_dest")
    }
    ranks = {account: 1 / len(accounts) for account in accounts}
    for _ in range(20):
        dangling_rank = sum(
            rank for account, rank in ranks.items() if account not in outflow
        )
        received = {account: dangling_rank / len(accounts) for account in accounts}
        for row in transfers:
            weight = float(row["amount"] / outflow[row["name_orig"]])
            received[row["name_dest"]] += weight * ranks[row["name_orig"]]
        ranks = {
            account: 0.15 / len(accounts) + 0.85 * received[account]
            for account in accounts
        }
    assert dict(
        collect_tuples(queries.money_flow_rank(spark, folder))
    ) == pytest.approx(ranks, rel=1e-10)


def test_communities_are_connected_and_have_correct_stats(spark, folder, data_dir):
    edges = {
        frozenset((r["name_orig"], r["name_dest"]))
        for r in read_non_self_transfers(folder)
    }
    fraud_senders = {
        row["name_orig"] for row in read_rows(folder, "txn_ledger") if row["is_fraud"]
    }
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)

    result = queries.transfer_communities(spark, folder).collect()
    assert sorted(row.account_id for row in result) == sorted(neighbours)
    communities = defaultdict(set)
    for row in result:
        communities[row.community_id].add(row.account_id)
    for row in result:
        members = communities[row.community_id]
        expected = (
            row.account_id in fraud_senders,
            min(members),
            len(members),
            len(members & fraud_senders),
        )
        assert tuple(row)[1:] == expected

    modularity = 0
    for community_id, members in communities.items():
        visited, frontier = set(), {community_id}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } & members - visited
        assert visited == members
        internal_degree = sum(len(neighbours[member] & members) for member in members)
        total_degree = sum(len(neighbours[member]) for member in members)
        modularity += (
            internal_degree / (2 * len(edges)) - (total_degree / (2 * len(edges))) ** 2
        )
    assert modularity >= (0.7 if folder == data_dir else 0)


def test_two_cliques_joined_by_one_edge_form_two_communities(spark):
    edges = [*combinations("abcde", 2), *combinations("vwxyz", 2), ("e", "v")]
    result = groups.transfer_communities(
        make_ledger_df(spark, [make_transfer(*edge) for edge in edges])
    )
    assert (
        "".join(collect_as_text(result.orderBy("account_id"), "community_id"))
        == "aaaaavvvvv"
    )


def test_taint_propagates_only_forward_in_time(spark):
    rows = [
        make_transfer("victim", "A", step=5, is_fraud=True),
        make_transfer("A", "too early", step=4),
        make_transfer("A", "B", step=5),
        make_transfer("A", "C", step=9),
        make_transfer("B", "C", step=6),
        make_transfer("C", "D", step=7),
        make_txn(type="CASH_OUT", name_orig="D", step=6),
        make_txn(type="CASH_OUT", name_orig="D", step=7),
    ]
    traced = sorted(
        collect_as_text(reach.trace_fraud_funds(make_ledger_df(spark, rows)))
    )
    assert traced == ["A,5,1,0.00", "B,5,1,0.00", "C,6,2,0.00", "D,7,1,10.00"]


def test_long_peel_chain_converges_in_few_iterations(spark, tmp_path, monkeypatch):
    rows = [make_transfer("victim", "0", step=0, is_fraud=True)]
    for hop in range(600):
        rows.append(
            make_transfer(f"{hop}", f"{hop + 1}", step=hop // 2 if hop != 550 else 0)
        )
        rows.append(make_transfer(f"{hop}", f"side {hop}", step=hop // 2 - hop % 2))
    rows.append(make_transfer("400", "100", step=700))
    folder = write_tables(tmp_path, {"txn_ledger": rows})
    monkeypatch.setattr(spreading, "SHORTCUTS_FROM_ITERATION", 2)
    materialize_spy = Mock(wraps=spreading.materialize_measuring)
    monkeypatch.setattr(spreading, "materialize_measuring", materialize_spy)
    for query in (queries.fraud_proximity, queries.trace_fraud_funds):
        materialize_spy.reset_mock()
        assert_matches_sql(query(spark, folder), folder, get_check_sql(query.__name__))
        assert materialize_spy.call_count < 33


def test_round_trips_are_counted_without_enumerating_paths(spark):
    legs = [
        make_transfer("A", "B", step=0),
        make_transfer("B", "C", step=1),
        make_transfer("C", "A", step=72),
    ]
    trips_df = round_trips.round_trip_transfers(make_ledger_df(spark, legs * 2000))
    assert collect_as_text(trips_df.drop("id")) == ["A,0,0,4000000,72"] * 2000


def test_losses_are_attributed_in_fifo_order(spark):
    rows = [
        make_transfer("friend", "mule", step=1, amount=30),
        make_transfer("victim", "mule", step=2, amount=100, is_fraud=True),
        make_txn(type="PAYMENT", name_orig="mule", step=3, amount=40),
        make_transfer("mule", "boss", step=4, amount=95, is_fraud=True),
        make_txn(type="CASH_OUT", name_orig="boss", step=5, amount=80),
    ]
    assert sorted(
        collect_as_text(losses.attribute_fraud_losses(make_ledger_df(spark, rows)))
    ) == [
        "2,victim,CASHED_OUT,boss,5,2,80.00",
        "2,victim,HELD,boss,None,2,10.00",
        "2,victim,SPENT,mule,3,1,10.00",
        "4,mule,HELD,boss,None,1,5.00",
    ]


def test_loss_attribution_on_long_chain_converges_in_few_iterations(spark, monkeypatch):
    rows = [
        make_transfer(f"{n}", f"{n + 1}", step=n, amount=100, is_fraud=n == 0)
        for n in range(600)
    ]
    rows += [make_txn(type="CASH_OUT", name_orig="600", step=600, amount=1)] * 99
    materialize_spy = Mock(wraps=losses.materialize_measuring)
    monkeypatch.setattr(losses, "materialize_measuring", materialize_spy)
    outcomes = collect_as_text(
        losses.attribute_fraud_losses(make_ledger_df(spark, rows)),
        "outcome",
        "hops",
        "amount",
    )
    assert Counter(outcomes) == {"CASHED_OUT,600,1.00": 99, "HELD,600,1.00": 1}
    assert materialize_spy.call_count < 22


def test_iterative_queries_clean_up_scratch_tables(spark, data_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for query in (queries.money_flow_rank, queries.fraud_proximity):
        existing_paths = set(checkpoint_dir.glob("*/*"))
        assert query(spark, data_dir).count()
        assert len(set(checkpoint_dir.glob("*/*")) - existing_paths) <= 2


@pytest.mark.parametrize("single_hops", [1, losses.SINGLE_HOPS])
def test_losses_match_fifo_queue_replay(spark, folder, monkeypatch, single_hops):
    """Each queue entry is (amount, received via fraud, hop count per originating theft)."""
    monkeypatch.setattr(losses, "SINGLE_HOPS", single_hops)
    queues = defaultdict(deque)
    attributions = defaultdict(list)

    def record_outcome(amount, theft_hops, *outcome_key):
        for theft, hops in theft_hops.items():
            attributions[*theft, *outcome_key].append((hops, amount))

    for row in sorted(
        read_rows(folder, "txn_ledger"), key=lambda r: (r["step"], r["id"])
    ):
        payer = row["name_dest" if row["type"] == "CASH_IN" else "name_orig"]
        queue = queues[payer]
        remaining = row["amount"] * (row["name_orig"] != row["name_dest"])
        while remaining > 0:
            available, via_fraud, theft_hops = (
                queue.popleft() if queue else (remaining, False, {})
            )
            consumed = min(available, remaining)
            remaining -= consumed
            if consumed < available:
                queue.appendleft((available - consumed, via_fraud, theft_hops))
            if row["type"] != "TRANSFER":
                outcome = "CASHED_OUT" if row["type"] == "CASH_OUT" else "SPENT"
                record_outcome(consumed, theft_hops, outcome, payer, row["id"])
                continue
            next_theft_hops = {theft: hops + 1 for theft, hops in theft_hops.items()}
            if row["is_fraud"] and not via_fraud:
                next_theft_hops[row["id"], payer] = 1
            queues[row["name_dest"]].append(
                (consumed, row["is_fraud"], next_theft_hops)
            )
    for account, queue in queues.items():
        for amount, _, theft_hops in queue:
            record_outcome(amount, theft_hops, "HELD", account, None)

    expected = [
        (*key, min(hops for hops, _ in entries), sum(amount for _, amount in entries))
        for key, entries in attributions.items()
    ]
    assert_same_rows(queries.attribute_fraud_losses(spark, folder).collect(), expected)
