"""Tests for tokenization and power-of-two packing, using the tokenizer as the reference."""

import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from loglantern.llm import packing, queries
from loglantern.llm.corpus import resolve_tokenizer_path
from loglantern.llm.tokenizing import token_ids
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_records, rows
from tests.llm.texts import make_corpus_df, read_column_by_doc_id

EDGE_CASE_TEXTS = [
    "Plain words, UPPER Case. And... dots., ,",
    "it's I'LL 'tis 1234 a1b2 x-y",
    "J̌ é ́ İ ΟΔΟΣ ẞ",
    "a\x1cb\x85c d e\x0bf\0g",
    "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>",
    " ".join(f"a{chr(code)}b {chr(code)}, {chr(code)}." for code in range(0x180)),
    "",
]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def make_sequential_tokens_df(spark, lengths):
    records = [
        {"doc_id": doc_id, "ids": pack_token_ids(list(range(length)))}
        for doc_id, length in enumerate(lengths)
    ]
    return make_df(spark, records, "doc_id bigint, ids binary")


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, vocabulary):
    path = resolve_tokenizer_path(vocabulary)
    tokenizer = Tokenizer.from_file(str(path))
    assert_same_rows(
        make_corpus_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
            "text", token_ids("text", path)
        ),
        [
            (text, pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids))
            for text in EDGE_CASE_TEXTS
        ],
    )


def test_splits_documents_into_power_of_two_chunks(spark):
    chunks_df = packing.split_into_chunks(
        make_sequential_tokens_df(spark, [0, 1, 8, 7, 21]), max_length=8
    )
    expected = {1: [(0, 1)], 2: [(0, 8)], 3: [(0, 4), (4, 2), (6, 1)]}
    expected[4] = [(0, 8), (8, 8), (16, 4), (20, 1)]
    assert_same_rows(
        chunks_df.select("doc_id", "start", "length", "ids"),
        [
            (doc_id, start, length, pack_token_ids(list(range(start, start + length))))
            for doc_id, spans in expected.items()
            for start, length in spans
        ],
    )
    with pytest.raises(ValueError, match="power of two"):
        packing.split_into_chunks(make_sequential_tokens_df(spark, [1]), max_length=12)


def test_each_sample_token_is_in_exactly_one_unpadded_sequence(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_VOCABULARY))
    )
    chunks = collect_records(queries.packed_sequences(spark, sample_dir))
    chunks_by_doc_id = defaultdict(list)
    assert len({chunk["sequence_id"] for chunk in chunks}) == len(chunks)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert chunk["offset"] == 0 and chunk["length"] == 2 ** chunk["bucket"] <= 4096
        chunks_by_doc_id[chunk["doc_id"]].append(chunk)
    for doc_id, text in read_column_by_doc_id(sample_dir).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        position = 0
        for chunk in chunks_by_doc_id[doc_id]:
            assert (chunk["start"], chunk["doc_tokens"]) == (position, len(ids))
            position += chunk["length"]
            assert chunk["ids_crc32"] == zlib.crc32(
                pack_token_ids(ids[chunk["start"] : position])
            )
        assert position == len(ids)


def test_batches_have_uniform_length_and_at_most_one_partial_batch_per_shard(
    spark, tmp_path
):
    chunks_df = packing.split_into_chunks(
        make_sequential_tokens_df(spark, [13] * 101), max_length=8
    )
    sequences_df = packing.assign_buckets(chunks_df, batch_tokens=16, shards=2)
    batch_sizes = Counter(rows(sequences_df.select("batch_id", "length")))
    assert len({batch_id for batch_id, _ in batch_sizes}) == len(batch_sizes)
    partial_batch_counts = Counter(
        length for (_, length), size in batch_sizes.items() if size * length != 16
    )
    assert max(partial_batch_counts.values()) <= 2
    repartitioned_df = packing.assign_buckets(
        chunks_df.repartition(5), batch_tokens=16, shards=2
    )
    assert_same_rows(repartitioned_df, rows(sequences_df))

    packing.write_buckets(sequences_df, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets" / "length=4")).count() == 101


def test_packs_edge_case_rows_without_single_partition_shuffle(
    odd_documents, no_documents
):
    sequences_df = packing.assign_buckets(queries.tokenize_and_chunk(odd_documents))
    chunks = collect_records(sequences_df)
    assert len({chunk["sequence_id"] for chunk in chunks}) == len(chunks)
    assert sum(chunk["start"] == 0 for chunk in chunks) == odd_documents.count()
    assert [chunk["ids"] for chunk in chunks if chunk["doc_id"] in (1, 2, 3)] == [
        pack_token_ids([2])
    ] * 3
    assert "SinglePartition" not in get_physical_plan(sequences_df)
    assert rows(packing.assign_buckets(queries.tokenize_and_chunk(no_documents))) == []
