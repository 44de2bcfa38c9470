"""Tests for running a single operator from the command line."""

import pytest
from pyspark.errors import AnalysisException

from loglantern.llm.__main__ import main
from loglantern.llm.fingerprints import fingerprint_documents
from tests.comparing import assert_same_rows, rows


def test_job_writes_output_and_fails_if_path_exists(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    args = ["document_fingerprints", str(tmp_path), str(tmp_path / "out")]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    assert_same_rows(
        spark.read.parquet(args[-1]), rows(fingerprint_documents(odd_documents))
    )
