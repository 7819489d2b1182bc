"""Test that results relying on row numbers or sampled ranges are stable after executor data loss."""

import pytest

from stockwatt.llm import queries
from tests.support import assert_same_rows
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize(
    "job",
    [
        queries.lattice_likelihood,
        queries.near_duplicates,
        queries.page_main_text,
        queries.source_mix,
    ],
)
def test_result_is_unchanged_after_executor_data_loss(
    spark, as_if_large, sample_folder, job
):
    result_df = job(spark, sample_folder)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
