"""Deduplication results are unchanged when shuffle output is lost, as on executor failure."""

import pytest

from loglantern.llm import line_dedup, simhash, substring_dedup
from loglantern.plans import staging
from tests.comparing import assert_same_rows
from tests.llm.texts import make_corpus_df, generate_text


@pytest.mark.parametrize("operator", [line_dedup, simhash, substring_dedup])
def test_staged_results_do_not_depend_on_earlier_shuffle_output(
    spark, as_if_huge, monkeypatch, operator
):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    original_measured = staging._measured
    shuffle_in_lineage = []

    def stage_and_drop_shuffle_output(*args):
        staged = original_measured(*args)
        tracker.removeOutputsOnExecutor("driver")
        lineage = staged.rows._jdf.queryExecution().toRdd().toDebugString()
        shuffle_in_lineage.append("Shuffled" in lineage)
        return staged

    monkeypatch.setattr(staging, "_measured", stage_and_drop_shuffle_output)
    texts = [generate_text(80, seed, line_words=10) for seed in range(20)]
    deduplicated_df = operator.deduplicate(
        make_corpus_df(spark, enumerate(texts + texts[:3] * 5))
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), enumerate(texts))
    assert shuffle_in_lineage and not any(shuffle_in_lineage)
