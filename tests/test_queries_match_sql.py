"""Check each built-in query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from tallyfit.session import session_settings
from tests.stated_queries import QUERY_SQL_PAIRS
from tests.support import (
    UNSCALABLE_OPERATORS,
    assert_matches_sql,
    get_executed_operators,
    physical_plan,
    get_sample_data_dir,
)

# Simulate lookup tables too large to broadcast, and check that dates do not depend on the session time zone.
NO_BROADCAST_NON_UTC_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


def compare(session, query, sql, data_dir, settings):
    with session_settings(session, settings):
        result_df = query(session, data_dir)
        plan = physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result_df, sql, data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_tables, empty_tables):
    """Run the selected cases concurrently in separate sessions, since each mostly waits on small Spark jobs."""
    setups = {
        "sample": (get_sample_data_dir("sf0.001"), {}),
        "odd": (odd_tables, NO_BROADCAST_NON_UTC_CONF),
        "empty": (empty_tables, {}),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    # The first streaming query would start the callback server, but concurrent queries would race to start it.
    ensure_callback_server_started(spark.sparkContext._gateway)
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(
                compare,
                spark.newSession(),
                case["query"],
                case["sql"],
                *setups[case["tables"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_its_sql(comparisons, query, sql, tables):
    comparisons[query, tables].result()


def test_intermediate_writes_and_checkpoints_avoid_unscalable_operators(
    spark, comparisons
):
    wait(comparisons.values())
    spark.range(1).collect()
    operators = get_executed_operators(spark)
    assert operators and not operators & UNSCALABLE_OPERATORS
