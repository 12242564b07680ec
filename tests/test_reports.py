"""Check each report against its reference SQL, where one exists, on three market datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from comparing import assert_matches_sql, get_physical_plan

from candlewright.plans import plain_sql
from candlewright.plans.catalog import discover_reports

MAX_CONCURRENT_REPORTS = 6

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, markets):
    """Yield a future of the physical plan and result rows for each selected test case.

    Small reports spend most of their time waiting, so they run concurrently.
    """

    def run_report(name: str, market: str):
        report_df = discover_reports()[name](spark, markets[market])
        return get_physical_plan(report_df), report_df.toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["market"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_REPORTS)
    yield {case: pool.submit(run_report, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", discover_reports())
@pytest.mark.parametrize("market", ["sample", "awkward", "empty"])
def test_report_has_scalable_plan_and_matches_reference_sql(
    outcomes, markets, name, market
):
    plan, arrow_table = outcomes[name, market].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name in plain_sql.names():
        assert_matches_sql(arrow_table, plain_sql.statement(name), markets[market])
    if market != "empty":
        assert arrow_table.num_rows > 0


def test_every_sql_statement_has_matching_report():
    assert set(plain_sql.names()) <= set(discover_reports())
