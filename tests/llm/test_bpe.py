import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerscope.llm.bpe.tokenizer import BpeTokenizer
from ledgerscope.llm.support.arrays import segment_offsets, segment_ids
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def test_edge_cases_match_reference_tokenizer(spark, tokenizer, library_tokenizer):
    rows = [
        *make_edge_case_rows(),
        (20, "it's <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> we'll 3.14 '''"),
    ]
    round_trip_col = tokenizer.round_trip(col("text"))
    result = (
        make_documents_df(spark, rows)
        .select("text", round_trip_col, tokenizer.encode(col("text")))
        .collect()
    )
    assert len(result) == len(rows)
    for text, (ids, decoded), encoded in result:
        assert (
            ids
            == encoded
            == library_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded == library_tokenizer.decode(ids, skip_special_tokens=False)


def test_random_characters_match_reference_tokenizer(tokenizer, library_tokenizer):
    rng = Random(0)
    code_point_ranges = [
        range(0x80),
        range(0x250),
        range(0x300, 0x370),
        range(0xD800),
        range(0x10000, 0x20000),
    ]
    texts = [
        "".join(
            chr(rng.choice(rng.choice(code_point_ranges[:num_ranges])))
            for _ in range(length)
        )
        for num_ranges in range(1, 6)
        for length in [*range(1, 30)] * 20
    ]
    texts += [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("a", "ab", "!.")
        for n in range(200)
    ]
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_verification_flags_exactly_the_incorrect_merge_proposals(tokenizer):
    rng, merges = Random(0), tokenizer.merges
    words = [
        "".join(rng.choices("aeinorst", k=rng.randint(1, 12))) for _ in range(5000)
    ]
    base_tokens, lengths = tokenizer.spell(pa.array(words))
    proposed = merges.propose(base_tokens, segment_offsets(lengths)[:-1], lengths)
    mismatched = np.unique(
        segment_ids(lengths)[proposed != merges.merge_exactly(base_tokens, lengths)]
    )
    assert 0 < len(mismatched) < len(words)
    assert (
        merges.failing_words(proposed, segment_ids(lengths)).tolist()
        == mismatched.tolist()
    )


def test_decode_skips_invalid_token_ids(spark, tokenizer):
    ids_df = spark.createDataFrame(
        [([518, -1, None, 10**6, 49407],), (None,)], "ids array<int>"
    )
    decoded = ids_df.select(tokenizer.decode(col("ids"))).collect()
    assert [row[0] for row in decoded] == ["the</w> <|endoftext|>", ""]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        make_documents_df(spark, []).select(tokenizer.round_trip(col("text"))).collect()
        == []
    )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        BpeTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
