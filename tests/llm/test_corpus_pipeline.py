"""End-to-end tests for the corpus pipeline. The toxic sentence is synthetic test data."""

import corpus_pipeline
from tests.comparing import rows
from tests.llm.texts import make_corpus_df, make_labels_df, generate_text


def write_data_dir(spark, documents_df, data_dir) -> str:
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    make_labels_df(spark, "toxic", []).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = generate_text(200, 0, line_words=20)
    passage = generate_text(70, 1)
    unique_text = generate_text(300, 2)
    texts = {
        0: original,
        1: f"{generate_text(100, 3)} {passage}",
        2: f"{generate_text(100, 4)} You are a stupid idiot.",
        3: original,
        4: f"{generate_text(90, 5)}\n{original.splitlines()[3]}",
        5: original.replace("\n", " ").replace("a", "A"),
        6: f"{passage} {unique_text}",
    }
    data_dir = write_data_dir(spark, make_corpus_df(spark, texts.items()), tmp_path)
    sequences_df = corpus_pipeline.run(spark, data_dir, output=str(tmp_path / "out"))

    def read_stage_output(stage: str) -> dict[int, str]:
        output_rows = rows(spark.read.parquet(str(tmp_path / "out" / stage)))
        assert all(n_chars == len(text) for _, text, n_chars in output_rows)
        return {doc_id: text for doc_id, text, _ in output_rows}

    del texts[2]
    assert read_stage_output("toxicity") == texts
    del texts[3]
    texts[4] = generate_text(90, 5)
    assert read_stage_output("line_dedup") == texts
    del texts[5]
    assert read_stage_output("simhash_near_dedup") == texts
    texts[6] = f" {unique_text}"
    assert read_stage_output("substring_dedup") == texts
    assert sorted(rows(sequences_df.filter("start = 0").select("doc_id"))) == [
        (0,),
        (1,),
        (4,),
        (6,),
    ]


def test_long_duplicate_passage_does_not_stage_one_row_per_word(
    spark, staged_counts, tmp_path
):
    passage = generate_text(5000, 0)
    unique_text = generate_text(30, 1)
    documents_df = make_corpus_df(
        spark, [(0, passage), (1, f"{passage} {unique_text}")]
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, documents_df, str(tmp_path)
    )
    assert sorted(rows(deduplicated_df.select("doc_id", "text"))) == [
        (0, passage),
        (1, f" {unique_text}"),
    ]
    assert max(staged_counts) < 500


def test_stages_preserve_schema_of_edge_case_rows(spark, odd_documents, tmp_path):
    output_dir = tmp_path / "out"
    sequences_df = corpus_pipeline.run(
        spark, write_data_dir(spark, odd_documents, tmp_path), str(output_dir)
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(str(output_dir / name)).dtypes == odd_documents.dtypes
    assert sequences_df.filter("start = 0").count() == 8


def test_empty_corpus_returns_no_sequences(spark, no_documents, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_data_dir(spark, no_documents, tmp_path)))
        == []
    )
