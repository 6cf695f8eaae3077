"""Tests for byte-pair encoding: parity with the tokenizers library and round trips."""

import json
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmetrics.llm import word_cache
from jobmetrics.llm.bpe import Merges, decode_ids, encode_texts
from jobmetrics.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER, token_round_trip
from jobmetrics.llm.word_cache import load_tokenizer
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import (
    documents,
    generate_long_text,
    make_edge_case_documents,
    generate_text,
    sample_rows,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u1680\u180e\u2003\u200b\u2028\u202f\u205f\u3000",
    *".,!?:;'|<$5٣aZéßàİΣJ\u030c\u0301汉🙂\x00",
    *["  ", " the", "'s", "'ll", "ing", "<|endoftext|>", "<|startoftext|>"],
]


def reference_digests(rows: list[tuple], tokenizer_file: str) -> list[tuple]:
    tokenizer = load_tokenizer(tokenizer_file)
    digests = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        digests.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    return digests


@pytest.mark.parametrize("tokenizer_file", [WORD_TOKENIZER, PACKING_TOKENIZER])
def test_matches_reference_tokenizer_on_sample_edge_case_and_random_texts(
    spark, sample_data, tokenizer_file
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(4000)]
    texts += [
        generate_long_text(),
        *(row["text"] for row in sample_rows(sample_data, "documents")),
    ]
    rows = make_edge_case_documents() + list(enumerate(texts, 100))
    result_df = token_round_trip(
        spark, {"documents": documents(spark, rows)}, tokenizer_file
    )
    assert_same_rows(result_df, reference_digests(rows, tokenizer_file))


def test_byte_level_round_trip_is_lossless(spark):
    encoded_df = encode_texts(
        documents(spark, make_edge_case_documents()), PACKING_TOKENIZER
    )
    decoded_df = decode_ids(encoded_df, PACKING_TOKENIZER).select("doc_id", "decoded")
    assert_same_rows(
        decoded_df,
        [(doc_id, text or "") for doc_id, text in make_edge_case_documents()],
    )


def test_decode_skips_null_and_out_of_vocabulary_ids(spark):
    rows = [(None,), ([],), ([64, None, -1, 10**6, 65],), ([127],)]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "ids array<int>"), PACKING_TOKENIZER
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "ab", "\ufffd"]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(token_round_trip(spark, {"documents": documents(spark, [])})) == []


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=40), st.randoms())
def test_priority_queue_merges_match_naive_implementation(symbols, rng):
    pairs = dict.fromkeys((rng.randrange(n), rng.randrange(n)) for n in range(2, 12))
    rules = [(*pair, merged_id) for merged_id, pair in enumerate(pairs, 2)]
    expected = list(symbols)
    while candidates := [
        (merged_id, i)
        for *pair, merged_id in rules
        for i in range(len(expected))
        if expected[i : i + 2] == pair
    ]:
        merged_id, i = min(candidates)
        expected[i : i + 2] = [merged_id]
    assert Merges(rules).apply(symbols) == expected


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 500)
    cache = word_cache.WordCache(lambda word: list(word.encode()))
    rng = random.Random(1)
    for _ in range(30):
        texts = [generate_text(rng, rng.randrange(40)) for _ in range(3)]
        assert cache.encode(pa.array(texts)).to_pylist() == [
            list(t.encode()) for t in texts
        ]


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    config = json.loads(load_tokenizer(PACKING_TOKENIZER).to_str())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="does not split"):
        load_tokenizer(str(tmp_path / "unsplit.json"))
