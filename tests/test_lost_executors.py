"""Losing an executor loses its shuffle map outputs. Recomputing only those outputs must give the same result."""

import pytest

from hazemart.operators.joins import lookup_join
from hazemart.operators.numbering import add_row_numbers
from hazemart.plans.star_build import StarBuilder
from hazemart.sources.tables import daily_obs
from tests.support import LARGE_DATA_SETTINGS, rows_of, new_session_with_settings

JOBS = {
    "salted lookup": lambda raw_df: lookup_join(
        raw_df.select("site_name"), raw_df.groupBy("site_name").count(), ["site_name"]
    ),
    "row numbers": lambda raw_df: add_row_numbers(
        raw_df.select("src_row"), ["src_row"], "number"
    ),
    "facts": lambda raw_df: StarBuilder(raw_df).fact_aod,
}


def lose_first_map_output_of_every_shuffle(spark) -> None:
    """Simulate executor loss by unregistering the first map output of every shuffle."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_statuses = tracker.shuffleStatuses().values().iterator()
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()
        if status.numAvailableMapOutputs():
            status.removeMapOutput(0, block_manager_id)


def count_completed_tasks(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return sum(
        tracker.getStageInfo(stage_id).numCompletedTasks for stage_id in stage_ids
    )


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_dir, name):
    session = new_session_with_settings(spark, LARGE_DATA_SETTINGS)
    result_df = JOBS[name](daily_obs(session, odd_dir).repartition("src_row"))
    expected = rows_of(result_df)

    for job_group in (f"{name}, intact", f"{name}, after the loss"):
        spark.sparkContext.setJobGroup(job_group, job_group)
        assert rows_of(result_df) == expected
        lose_first_map_output_of_every_shuffle(spark)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert count_completed_tasks(
        spark, f"{name}, after the loss"
    ) > count_completed_tasks(spark, f"{name}, intact")
