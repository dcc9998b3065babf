from __future__ import annotations

import random
import string
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from opsloom.llm import queries, tokenizing
from opsloom.llm.addressable import Shard, write_shard
from opsloom.llm.bpe import BpeCodec, MergeRules, decode_ids, encode_texts
from opsloom.llm.token_store import TokenStore
from opsloom.llm.tokenizing import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    library_encoder,
    resolve_tokenizer_path,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_docs,
    collect_tuples,
)
from tests.support import create_df

BYTES = resolve_tokenizer_path(BYTE_VOCABULARY)
WORDS = resolve_tokenizer_path(WORD_VOCABULARY)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎   　̸́.,'!<|=1éßΣİ😀",
    *(
        "  ",
        "'s",
        "'ll",
        "a",
        "aaa",
        "the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


@cache
def coders(vocabulary: str) -> tuple:
    return (
        Tokenizer.from_file(vocabulary),
        BpeCodec(vocabulary),
        library_encoder(vocabulary),
    )


@pytest.mark.parametrize("vocabulary", [BYTES, WORDS])
@settings(deadline=None, max_examples=200, derandomize=True)
@given(TEXTS)
def test_encoders_and_decoder_match_reference_tokenizer(vocabulary, texts):
    tokenizer, codec, cached_encoder = coders(vocabulary)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.binary()))
    assert (
        ids.to_pylist()
        == cached_encoder(pa.array(texts, pa.binary())).to_pylist()
        == expected
    )
    decoded = [tokenizer.decode(row, skip_special_tokens=False) for row in expected]
    assert codec.decode(ids).to_pylist() == decoded


@pytest.mark.parametrize("seed", range(5))
def test_candidate_encoding_is_compatible_if_and_only_if_correct(seed):
    rng = random.Random(seed)
    tokens = ["0", "1"]
    rules = []
    while len(rules) < 12:
        left, right = rng.choices(range(len(tokens)), k=2)
        if len(text := tokens[left] + tokens[right]) < 6 and text not in tokens:
            rules.append((left, right, len(tokens)))
            tokens.append(text)
    merges = MergeRules(np.array(rules), len(tokens))
    outcomes = set()
    for word in product([0, 1], repeat=7):
        expected = "".join(map(chr, word))
        for left, right, merged in rules:
            expected = expected.replace(chr(left) + chr(right), chr(merged))
        encoder_args = np.array(word), np.zeros(len(word), np.int64)
        assert merges.encode(*encoder_args)[0].tolist() == list(map(ord, expected))
        candidate = merges.propose(*encoder_args)[0]
        outcomes.add(
            is_compatible := merges.compatible(candidate[:-1], candidate[1:]).all()
        )
        assert is_compatible == (candidate.tolist() == list(map(ord, expected)))
    assert outcomes == {True, False}


@pytest.mark.parametrize("vocabulary", [BYTES, WORDS])
def test_long_word_encoding_matches_reference_tokenizer(vocabulary):
    rng = random.Random(6)
    letter_runs = [
        letter * rng.choice([1, 1, 2, 7, 301])
        for letter in rng.choices("aeolsh", k=3000)
    ]
    texts = [
        "".join(rng.choices(string.ascii_lowercase, k=50_000)),
        "".join(letter_runs),
        "-" * 9999,
    ]
    ids = coders(vocabulary)[1].encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == brute_force.encode_with_reference_tokenizer(
        vocabulary, texts
    )


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 3000)
    texts = [generate_text(seed % 3, 100) for seed in range(8)]
    actual = [
        library_encoder(BYTES)(pa.array([text], pa.binary()))[0].as_py()
        for text in texts
    ]
    assert actual == brute_force.encode_with_reference_tokenizer(BYTES, texts)


def test_round_trip_query_matches_reference_tokenizer(spark, corpus):
    expected = brute_force.round_trip_tokens(read_docs(corpus), WORDS)
    assert_rows_equal(queries.token_round_trip(spark, corpus), expected)


def test_byte_tokens_decode_to_original_text(spark):
    decoded_df = decode_ids(
        encode_texts(create_docs_df(spark, make_edge_case_docs()), BYTES), BYTES
    )
    assert_rows_equal(
        decoded_df,
        [(doc_id, text or "") for doc_id, text in make_edge_case_docs()],
        "doc_id",
        "decoded",
    )


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([64, None, -1, 10**6, 65],)]
    )
    assert_rows_equal(decode_ids(ids_df, WORDS), [("",), ("",), ("a b",)], "decoded")


def test_all_documents_are_stored_contiguously_in_id_order(spark, corpus):
    stored_df = queries.stored_tokens(spark, corpus)
    expected = brute_force.compute_stored_tokens(read_docs(corpus), BYTES)
    assert_rows_equal(stored_df, expected, "doc_id", "n_tokens", "ids_crc32")
    rows = sorted(collect_tuples(stored_df, "start", "n_tokens", "doc_id"))
    assert [row[0] for row in rows] == list(
        accumulate((row[1] for row in rows), initial=0)
    )[:-1]
    assert rows == sorted(rows, key=lambda row: brute_force.nulls_last(row[2]))


def test_store_looks_up_tokens_across_shards_and_rejects_overwrite(spark, tmp_path):
    texts = [generate_text(seed, 40) for seed in range(60)]
    store = TokenStore(spark, str(tmp_path / "a [b]"))
    docs_df = create_docs_df(spark, enumerate(texts))
    store.write(docs_df, BYTES, end_id=50256, shard_tokens=700)
    ids = [
        token_id
        for row in brute_force.encode_with_reference_tokenizer(BYTES, texts)
        for token_id in [*row, 50256]
    ]
    assert store.manifest().count() > 8
    positions = [*range(-7, len(ids) + 20, 7), len(ids) - 1, 0, None]
    tokens_df = store.tokens_at(create_df(spark, "position long", zip(positions)))
    assert_rows_equal(
        tokens_df,
        [
            (position, ids[position])
            for position in set(positions) & set(range(len(ids)))
        ],
    )
    with pytest.raises(FileExistsError):
        store.write(docs_df, BYTES, end_id=0)


class CountingFile(pa.BufferReader):
    bytes_read = 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return super().read_at(size, offset)


def serialize_shard(ids: np.ndarray) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    write_shard(sink, pa.array([1]), np.array([len(ids)]), ids)
    return sink.getvalue()


@pytest.mark.parametrize("distinct", [1, 256, 257, 70_000])
def test_random_access_reads_few_bytes_at_every_encoding_level(distinct):
    rng = np.random.default_rng(distinct)
    ids = (
        rng.permutation(np.concatenate([np.arange(distinct), np.zeros(5000, int)])) * 3
    )
    file = CountingFile(serialize_shard(ids))
    shard = Shard(file)
    assert (shard.tokens(0, len(ids)) == ids).all()
    assert (shard.tokens(511, 1030) == ids[511:1030]).all()
    for position in [
        0,
        511,
        512,
        len(ids) - 1,
        *rng.integers(0, len(ids), 300).tolist(),
    ]:
        file.bytes_read = 0
        assert (
            shard.tokens(position, position + 1)[0] == ids[position]
            and file.bytes_read < 150
        )


def test_corrupt_shards_are_rejected():
    content = serialize_shard(np.arange(1000))
    for truncated in (content[1:], content[:-1]):
        with pytest.raises(ValueError):
            Shard(pa.BufferReader(truncated))
