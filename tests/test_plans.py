"""Physical plans: shuffles, Python nodes and pushed filters."""

from reviewflow.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_average_rating_plan_has_no_python_and_partial_aggregation(spark, sf):
    plan = _plan(reports.avg_rating_per_category(spark, sf))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_count" in plan or "partial_sum" in plan
    # Current versions need one shuffle on review_id, the category average one more.
    assert plan.count("Exchange hashpartitioning") <= 2


def test_column_pruning_reaches_the_scan(spark, sf):
    plan = _plan(reports.rating_distribution(spark, sf))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("review_text" not in line and "reviewer_name" not in line for line in scan)
