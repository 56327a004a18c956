"""Check that every named query expressible in plain SQL matches the result of that SQL in DuckDB."""

import pytest

from beatbook.plans.cases.outcomes import link_cases
from beatbook.plans.places.hotspots import merge_dense_cells
from beatbook.plans.warehouse.clean import read_clean
from beatbook.registry import build_equivalent_sql, get_named_queries, sql_files
from beatbook.sources.datasets import read_dataset
from tests.compare import assert_same_table, run_duckdb_query, running

QUERIES_WITH_SQL = [name for name in get_named_queries() if name in sql_files()]
QUERIES_REQUIRING_TRAINING_DATA = (
    "score_with_saved_model",
    "monthly_model_scores",
    "stream_score_incidents",
)


@pytest.fixture(
    scope="module", params=["medium_data", "odd_data", "awkward_data", "empty_data"]
)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    with running(
        spark, {item.callspec.params["name"]: data_dir for item in selected_tests}
    ) as futures:
        yield futures


def test_contraction_only_connected_components_match_sql(spark, small_data):
    dfs_by_query = {
        "linked_cases": link_cases(
            read_dataset(spark, small_data, "incidents_raw"), finish_edges=0
        ),
        "hotspot_clusters": merge_dense_cells(
            read_clean(spark, small_data), finish_edges=0
        ),
    }
    for name, df in dfs_by_query.items():
        assert_same_table(
            df.toArrow(), run_duckdb_query(small_data, build_equivalent_sql(name))
        )
