import hashlib
import itertools

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.byte_pairs import BpeMergeTable, decode_ids, encode_texts
from quayside.llm.corpus import read_corpus, get_tokenizer_path
from quayside.llm.queries import byte_pair_round_trip
from quayside.llm.vocabulary import (
    PRETOKENIZE_PATTERN,
    encode_distinct,
    read_ranks,
    read_tokenizer_json,
)
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'sa1.é«語あ😀\u0301",
    "  ",
    " the",
    "'ll",
    "ing",
]
SHORT_WORDS = [
    bytes(word) for n in (2, 3, 4) for word in itertools.product(b"ab", repeat=n)
]


def build_tiktoken_encoder(tokens: list[bytes]):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_with_merges(merges: BpeMergeTable, texts: list[str]) -> list[list[int]]:
    ids, offsets = encode_distinct(
        pa.array(texts, pa.string()), merges.encode, merges.widths
    )
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@pytest.fixture(scope="module")
def tokens() -> list[bytes]:
    return read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def test_encoding_matches_tiktoken_for_mixed_whitespace_and_scripts(tokens):
    merges = BpeMergeTable(tokens)
    reference_encode = build_tiktoken_encoder(tokens)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def check(texts):
        assert encode_with_merges(merges, texts) == list(map(reference_encode, texts))

    check()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(SHORT_WORDS), unique=True, min_size=8),
    st.lists(st.text("ab", min_size=6, max_size=40), min_size=1),
)
def test_encoding_matches_tiktoken_for_any_merge_order(merged_tokens, texts):
    tokens = [bytes([byte]) for byte in range(256)] + merged_tokens
    assert encode_with_merges(BpeMergeTable(tokens), texts) == list(
        map(build_tiktoken_encoder(tokens), texts)
    )


def test_encodes_very_long_word_in_linear_time(tokens):
    text = "ab" * 300_000 + "=" * 300_001
    assert (
        b"".join(
            tokens[rank]
            for rank in encode_with_merges(BpeMergeTable(tokens), [text])[0]
        )
        == text.encode()
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_encode_decode_round_trip(spark, tokens, rows):
    encode = build_tiktoken_encoder(tokens)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(
        decode_ids(encode_texts(documents(spark, rows), tokens), tokens), expected
    )


def test_decoding_keeps_partial_characters_and_skips_nulls(spark, tokens):
    rows = [(None,), ([],), ([tokens.index(b"\xc3"), None, tokens.index(b"a")],)]
    decoded = decode_ids(from_records(spark, rows, "ids array<int>"), tokens).select(
        "decoded"
    )
    assert_same_rows(decoded, [(b"",), (b"",), (b"\xc3a",)])


def test_sample_corpus_digests_match_tiktoken(spark, tokens, small_dir):
    encode = build_tiktoken_encoder(tokens)
    expected = []
    for row in read_corpus(spark, small_dir).collect():
        ids = encode(row.text)
        hash_inputs = ",".join(map(str, ids)), row.text
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(byte_pair_round_trip(spark, small_dir), expected)


def test_json_and_tiktoken_files_load_same_vocabulary():
    from_json = read_tokenizer_json(get_tokenizer_path("byte_bpe_50k.json"))
    assert from_json == read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    with pytest.raises(ValueError, match="not byte-level"):
        read_tokenizer_json(get_tokenizer_path("word_bpe_49k.json"))
