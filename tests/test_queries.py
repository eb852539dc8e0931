"""Compare built-in queries with DuckDB reference SQL and check plans for unscalable operators."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from seasonlake.catalog import TABLES
from seasonlake.cli import get_builtin_queries
from tests.compare import assert_matches_sql, get_physical_plan
from tests.odd_tables import write_edge_case_tables

QUERIES = get_builtin_queries()
WITHOUT_SQL = {
    "reports.sample_items",
    "insights.similar_items",
    *[name for name in QUERIES if name.startswith("estimates.")],
}
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


def get_reference_sql(query_name: str) -> str | None:
    module, function = query_name.split(".")
    module = f"seasonlake.plans.{module}_sql"
    return find_spec(module) and getattr(import_module(module), function.upper(), None)


@pytest.fixture(scope="module")
def checks(request, spark, test_data, tmp_path_factory):
    """Return a future with the physical plan and row count for each selected test case.

    The checks spend most of their time waiting, so they run concurrently. DataFrames are not
    retained because that would prevent their broadcast tables from being released.
    """
    data_dirs = {
        "sample": test_data / "sf0.01",
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1),
    }

    def check_query(name, dataset):
        result_df = QUERIES[name](spark, str(data_dirs[dataset]))
        if name in WITHOUT_SQL:
            row_count = len(result_df.collect())
        else:
            row_count = assert_matches_sql(
                result_df, get_reference_sql(name), data_dirs[dataset]
            )
        return get_physical_plan(result_df), row_count

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(check_query, *case) for case in selected_cases}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_every_deterministic_query_has_reference_sql():
    assert {name for name in QUERIES if not get_reference_sql(name)} == WITHOUT_SQL


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_result_and_plan(checks, name, tables):
    plan, row_count = checks[name, tables].result()
    assert row_count > 0
    assert not UNSCALABLE_OPERATORS.search(plan)


@pytest.mark.parametrize(
    ("name", "present", "absent"),
    [
        (
            "reports.schedule_in_year",
            "GreaterThanOrEqual(aired_from,2023-12-31)",
            "Exchange",
        ),
        ("reports.genres_in_year", "ReadSchema: struct<mal_id:bigint>", "string_text"),
        ("reports.top_genres", "EqualTo(kind,genres)", "anime_id"),
        ("reports.earliest_with_theme", "TakeOrderedAndProject", "rangepartitioning"),
        ("reports.sample_items", "TakeOrderedAndProject", "Exchange"),
        ("titles.title_tokens", "title:string,title_english:string>", "Exchange"),
        ("titles.top_words", "TakeOrderedAndProject", "rangepartitioning"),
        ("insights.pioneers", "WindowGroupLimit", "SinglePartition"),
        ("collection.page_records", "ShuffledHashJoin Inner BuildRight", "Window"),
        ("collection.season_coverage", "EqualTo(media_type,tv)", "body"),
    ],
)
def test_plans_prune_columns_and_push_down_filters_and_limits(
    spark, test_data, plan_of, name, present, absent
):
    plan = plan_of(QUERIES[name](spark, str(test_data / "sf0.001")))
    assert present in plan
    assert absent not in plan


def test_imported_catalog_is_queryable_by_unqualified_table_names(spark, test_data):
    totals = QUERIES["loads.import_catalog"](spark, str(test_data / "sf0.001"))
    count_sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM {name}" for name in TABLES
    )
    assert dict(spark.sql(count_sql).collect()) == {
        row[0]: row[1] for row in totals.collect()
    }


def test_filter_does_not_duplicate_json_parsing(spark, test_data, plan_of):
    plan = plan_of(
        QUERIES["projections.studio_rows"](spark, str(test_data / "sf0.001"))
    )
    assert (plan.count("from_json("), plan.count("parseJson")) == (1, 1)
