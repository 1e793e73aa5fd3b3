"""Check that results can be recomputed from shared storage after executor loss."""

import pytest

from tests.compare import assert_same_rows
from tests.rows import column
from txnwatch.plans import build_catalog
from txnwatch.primitives.numbering import add_sequential_ids
from txnwatch.session import cached


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle outputs and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("name", ["all_alerts", "balance_breaks", "fraud_distance"])
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, name):
    result = build_catalog()[name](spark, awkward_dir)
    expected = result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)


def test_sequential_ids_stay_consecutive_after_executor_loss_between_count_and_write(
    spark,
):
    with cached(spark.range(1000).repartition(7)) as df:
        numbered_df, _ = add_sequential_ids(df, "serial")
        simulate_executor_loss(spark)
        assert column(numbered_df, "serial") == list(range(1, 1001))
