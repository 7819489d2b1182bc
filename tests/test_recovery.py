"""Test recomputation after executor data loss for jobs that use sampled ranges or iteration."""

import pytest

from stockwatt.catalog import get_jobs
from tests.support import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    [
        "capacity_capped_site_split",
        "linked_site_groups",
        "site_energy_share",
        "stock_rollforward_continuous",
        "stock_transfer_proposals",
    ],
)
def test_result_is_recomputed_correctly_after_executor_loss(
    spark, as_if_large, odd_folder, name
):
    result = get_jobs()[name](spark, odd_folder)
    assert result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, name, odd_folder)
