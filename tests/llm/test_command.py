"""Tests for the corpus operators' command-line interface."""

import pyarrow.parquet as pq

from stockwatt.llm.__main__ import main
from tests.llm.corpus import read_sample_table


def test_job_writes_one_row_per_document(spark, sample_folder, tmp_path):
    main(["token_counts", sample_folder, str(tmp_path / "counts")])
    assert len(pq.read_table(tmp_path / "counts")) == len(
        read_sample_table(sample_folder, "documents")
    )
