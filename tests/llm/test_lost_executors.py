"""Check that results are unchanged when shuffle output is recomputed after an executor is lost."""

import pytest

from hazemart.llm.mixing import plan_mix
from hazemart.llm.quality_rules import apply_quality_rules
from hazemart.llm.queries import TRAINING_MIX
from hazemart.llm.simhash import drop_near_duplicates
from tests.llm.corpus import documents, generate_text
from tests.support import LARGE_DATA_SETTINGS, rows_of, new_session_with_settings
from tests.test_lost_executors import lose_first_map_output_of_every_shuffle


@pytest.mark.parametrize(
    "job",
    [
        apply_quality_rules,
        drop_near_duplicates,
        lambda docs: plan_mix(docs, TRAINING_MIX),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, job):
    docs = documents(
        new_session_with_settings(spark, LARGE_DATA_SETTINGS),
        [f"Menu\n{generate_text(n % 150, 20)}" for n in range(200)],
    )
    result = job(docs.repartition("doc_id"))
    baseline_rows = rows_of(result)
    lose_first_map_output_of_every_shuffle(spark)
    assert rows_of(result) == baseline_rows != []
