"""Tests for joining results back to documents with each size-dependent join strategy."""

import re

import pytest
from pyspark.sql import functions as F

from loglantern.llm.corpus import DOCUMENT_KEY, document_key, join_document_results
from loglantern.llm.labels import is_held_out, select_trusted_documents
from loglantern.plans import bloom
from loglantern.plans.staging import stage
from tests.comparing import assert_same_rows, get_physical_plan, rows
from tests.llm.texts import make_corpus_df, make_labels_df


@pytest.fixture(params=["broadcast", "filtered", "weakly filtered", "unfiltered"])
def any_join(request, monkeypatch):
    if request.param != "broadcast":
        request.getfixturevalue("as_if_huge")
    max_words = {"weakly filtered": 4, "unfiltered": 0}.get(
        request.param, bloom.MAX_WORDS
    )
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)


def flag_every_tenth_document(documents_df):
    flagged_df = documents_df.filter("doc_id % 10 = 0 OR doc_id IS NULL")
    return stage(
        flagged_df.select(*document_key(), F.lit(7).alias("found")).dropDuplicates(
            list(DOCUMENT_KEY)
        )
    )


def test_all_join_strategies_attach_results_to_matching_rows(spark, any_join):
    input_rows = [(doc_id, f"text {doc_id}") for doc_id in range(1000)]
    input_rows += [
        (0, "text 0"),
        (1, "text 1"),
        (1, None),
        (None, "x"),
        (None, None),
        (None, None),
    ]
    documents_df = make_corpus_df(spark, input_rows).selectExpr(
        "*", "1 AS concerned", "2 AS _word", "3 AS _bits"
    )
    results = flag_every_tenth_document(documents_df)
    columns = ("row.doc_id", "row.text", "row.concerned", "found")
    expected = [(i, text, 1, None if i and i % 10 else 7) for i, text in input_rows]
    assert_same_rows(
        join_document_results(documents_df, results).select(*columns), expected
    )
    matched_df = join_document_results(documents_df, results, "inner").select(*columns)
    assert_same_rows(matched_df, [row for row in expected if row[-1]])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bloom_filter_is_applied_before_shuffle(spark, as_if_huge, how):
    documents_df = stage(
        make_corpus_df(spark, [(doc_id, "text") for doc_id in range(100)])
    ).rows
    plan_tree = get_physical_plan(
        join_document_results(
            documents_df, flag_every_tenth_document(documents_df), how
        )
    ).partition("\n\n")[0]
    operators = re.findall(
        r"ShuffledHashJoin|BroadcastHashJoin|\bExchange|Sort", plan_tree
    )
    assert operators[:4] == [
        "ShuffledHashJoin",
        "Exchange",
        "BroadcastHashJoin",
        "Exchange",
    ]
    assert "Exchange" not in operators[4:]


def test_labels_with_narrower_id_type_select_same_documents(spark, any_join):
    documents_df = make_corpus_df(spark, [(doc_id, "text") for doc_id in range(200)])
    labels_df = make_labels_df(
        spark, "quality", [(doc_id, doc_id % 2) for doc_id in range(200)] * 2
    )
    int_id_labels_df = labels_df.withColumn("doc_id", F.col("doc_id").cast("int"))
    expected = rows(documents_df.filter(~is_held_out() & (F.col("doc_id") % 2 == 1)))
    assert_same_rows(select_trusted_documents(documents_df, int_id_labels_df), expected)
