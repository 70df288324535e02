"""Check every query against its reference SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from stopclock.definitions import has_sql_definition
from stopclock.operators.lookup import BROADCAST_LIMIT_SETTING
from stopclock.registry import get_all_queries
from stopclock.sources.schemas import INPUT_SCHEMAS
from tests.comparing import assert_matches_sql_definition, defined
from tests.made_up import deliver

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


def run_checks_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run the check for each selected test that uses the requesting fixture and return the futures by query name.

    The queries are small, so several run concurrently.
    """

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        if name in QUERIES_WITH_SQL:
            assert_matches_sql_definition(result_df, name, data_dir)
        else:
            assert result_df.isEmpty()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_outcomes(request, spark, sample_tables):
    return run_checks_concurrently(request, spark, sample_tables)


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, awkward_tables):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return run_checks_concurrently(request, session, awkward_tables)


@pytest.fixture(scope="module")
def empty_outcomes(request, spark, tmp_path_factory):
    return run_checks_concurrently(
        request,
        spark,
        deliver(tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_outcomes, sample_tables, name):
    sample_outcomes[name].result()
    assert (
        defined(name, sample_tables).limit(1).fetchall()
    ), "an empty result would prove nothing"


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_broadcast_disabled(
    awkward_outcomes, name
):
    awkward_outcomes[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(empty_outcomes, name):
    empty_outcomes[name].result()
