from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerscope.llm.support.arrays import argsort_rows
from ledgerscope.llm.support.components import find_local_roots, find_component_roots
from ledgerscope.llm.support.exchange import (
    BLOCK_SCHEMA,
    Exchange,
    pack,
    unpack,
    unpack_all,
)
from ledgerscope.llm.support.words import Words
from tests.llm.corpora import compute_component_ids, split_words

relaxed_settings = settings(deadline=None, suppress_health_check=list(HealthCheck))


@relaxed_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.lists(st.floats(allow_nan=False)))
def test_blocks_round_trip(integers, doubles):
    columns = {
        "any": np.array(integers, np.int64),
        "rising": np.array(sorted(integers), np.int64),
        "doubles": np.array(doubles),
    }
    restored = unpack(pack(columns))
    assert all(
        np.array_equal(restored[name], values) for name, values in columns.items()
    )


@relaxed_settings
@given(
    st.lists(
        st.tuples(
            *[st.integers(0, 2) | st.integers(0, 2**bits - 1) for bits in (9, 63, 23)]
        )
    )
)
def test_argsort_rows_is_stable_for_any_key_width(rows):
    order = argsort_rows(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


@relaxed_settings
@given(st.lists(st.none() | st.text("aAbé \n\x00", max_size=40)))
def test_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert words.per_text.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@pytest.mark.parametrize("fan_out", [3, 512])
def test_exchange_routes_records_by_key_for_any_fan_out(spark, fan_out):
    exchange = Exchange(20, fan_out)

    def send(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.send(ids % 20 << 40, {"number": ids})

    def receive(blocks):
        return pa.table(
            {"key": blocks["key"][:1], "got": [unpack_all(blocks["block"])["number"]]}
        )

    shuffled_df = exchange.deliver(
        spark.range(0, 1000, 1, 3).mapInArrow(send, BLOCK_SCHEMA)
    )
    result_df = shuffled_df.groupBy("key").applyInArrow(
        receive, "key long, got array<long>"
    )
    assert {key >> 40: sorted(values) for key, values in result_df.collect()} == {
        key: list(range(key, 1000, 20)) for key in range(20)
    }


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((79, n) for n in range(40, 79)),
        (80, 80),
    ]
    expected = compute_component_ids(list(range(81)), edges)
    assert find_local_roots(81, *np.array(edges).T).tolist() == expected
    roots_df = find_component_roots(spark.createDataFrame(edges, "a long, b long"))
    assert dict(roots_df.collect()) == dict(enumerate(expected[:80]))
