"""Tests for byte-level BPE against tiktoken and a reference that merges one pair at a time."""

import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loglantern.llm import byte_bpe, queries
from loglantern.llm.corpus import resolve_tokenizer_path
from tests.building import make_df
from tests.comparing import assert_same_rows, rows
from tests.llm.texts import make_corpus_df, read_column_by_doc_id


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    pattern = byte_bpe.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def reference_bpe_merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [data] if data in ranks else [bytes([byte]) for byte in data]
    while True:
        pairs = [b"".join(parts[index : index + 2]) for index in range(len(parts) - 1)]
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        _, index = min(candidates)
        parts[index : index + 2] = [pairs[index]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 299_999)))
def test_bitmap_returns_ranks_in_ascending_order(input_ranks):
    bitmap = byte_bpe.RankBitmap(300_000)
    popped_ranks = []
    for rank in input_ranks:
        bitmap.add(rank)
    while bitmap:
        popped_ranks.append(bitmap.lowest())
        bitmap.remove(popped_ranks[-1])
    assert popped_ranks == sorted(set(input_ranks))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=3, max_size=25
    ),
    st.lists(st.text("ab", max_size=40), max_size=5),
)
def test_merges_match_reference_for_any_rank_order(tokens, pre_tokens):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    merged = byte_bpe.Merger(ranks)([text.encode() for text in pre_tokens])
    expected = [reference_bpe_merge(text.encode(), ranks) for text in pre_tokens]
    assert merged.to_pylist() == expected


def test_edge_case_texts_and_long_pre_tokens_round_trip(
    spark, odd_documents, ranks, expected_ids
):
    rng = random.Random(0)
    texts = [
        "a" * 60_000,
        "".join(rng.choices("etaoinshr", k=60_000)),
        "".join(rng.choices("ab1 \n\t'sé中\x1c\x85 ́²\U0001f600.", k=5000)),
        " " * 5000 + "x  \n",
        "<|endoftext|> I'll DON'T",
    ]
    documents_df = (
        make_corpus_df(spark, enumerate(texts))
        .select("text")
        .union(odd_documents.select("text"))
    )
    encoded_df = documents_df.withColumn("ids", byte_bpe.encode("text", ranks))
    for text, ids, decoded in rows(
        encoded_df.select("*", byte_bpe.decode("ids", ranks))
    ):
        assert ids == expected_ids(text or "")
        assert decoded == (text or "").encode()


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    id_lists = [None, [None], [-1], [len(ranks)], [], [ranks[b"a"]]]
    ids_df = make_df(spark, [{"ids": ids} for ids in id_lists], "ids array<int>")
    decoded_df = ids_df.select(byte_bpe.decode("ids", ranks))
    assert_same_rows(decoded_df, [(None,)] * 4 + [(b"",), (b"a",)])


def test_empty_input_returns_no_rows(no_documents, ranks):
    assert (
        rows(
            no_documents.select(byte_bpe.decode(byte_bpe.encode("text", ranks), ranks))
        )
        == []
    )


def test_sample_digests_match_tiktoken(spark, sample_dir, expected_ids):
    def compute_digests(text: str) -> tuple:
        ids = expected_ids(text)
        serialized_ids = " ".join(map(str, ids))
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest() for part in (serialized_ids, text)
        )

    assert_same_rows(
        queries.byte_bpe_round_trip(spark, sample_dir),
        [
            (doc_id, *compute_digests(text))
            for doc_id, text in read_column_by_doc_id(sample_dir).items()
        ],
    )
