"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from hazemart.queries import find_queries
from tests.support import get_physical_plan, new_session_with_settings

QUERIES = find_queries()
ROW_WISE_QUERIES = [
    "clean_observations",
    "unpivot_readings",
    "angstrom_refit",
    "aod_at_550nm",
    "strict_time_audit",
]


@pytest.fixture(scope="module")
def build(spark, tables_dir):
    session = new_session_with_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": 5000,
        },
    )
    return lambda name: QUERIES[name](session, f"{tables_dir}/sf0.001")


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(build, name):
    assert not re.search(
        "Exchange|Python|InArrow|InPandas", get_physical_plan(build(name))
    )


@pytest.mark.parametrize(
    "name", [*ROW_WISE_QUERIES, "build_fact_aod", "site_coverage", "column_profile"]
)
def test_codegen_across_all_bands_stays_below_jit_method_size_limit(
    build, name, capsys
):
    build(name).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert max(method_sizes) < 8000


def test_filters_and_projections_are_pushed_down_to_scan(build):
    assert "EqualTo(site_name,Calibration_Mesa)" in get_physical_plan(
        build("site_extract")
    )
    assert (
        "ReadSchema: struct<site_name:string,date_text:string,aod_500nm:double>"
        in get_physical_plan(build("site_trends"))
    )
    assert "ReadSchema: struct<id_date:bigint,aod_value:double>" in get_physical_plan(
        build("yearly_mean_aod")
    )


def test_facts_are_unpivoted_after_the_last_shuffle(build):
    plan_after_unpivot = get_physical_plan(build("build_fact_aod")).partition(
        "Generate posexplode"
    )[0]
    assert not re.search("Exchange|Sort|Window", plan_after_unpivot)


def test_head_and_tail_avoids_global_sort(build):
    plan = get_physical_plan(build("head_and_tail"))
    assert plan.count("TakeOrderedAndProject") == 2
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name, key",
    [("yearly_mean_aod", "year"), ("sort_rows", "obs_date"), ("tail_rows", "src_row")],
)
def test_ordered_queries_are_sorted_with_nulls_last(build, name, key):
    values = [row[key] for row in build(name).collect()]
    assert values == sorted(values, key=lambda value: (value is None, value))
