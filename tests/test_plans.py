"""Plan checks: no Python in the built-in jobs, pushdown and pruning, broadcasts."""

from __future__ import annotations

import os

import pytest

from tallyframe.plans import quality, sales, scores

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    sales.vendor_item_counts_job, sales.order_values_job, sales.customer_tags_job, sales.orders_in_period_job,
    sales.order_totals_job, sales.product_summary_job, sales.order_net_values_job, sales.tag_pair_counts_job,
    sales.top_customers_by_value_job, scores.top_student_by_subject_job, scores.subject_top_ties_job,
    quality.order_corrections_job, quality.order_quality_check_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_builtin_jobs_run_without_python(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = sales.vendor_item_counts_job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product:string,quantity:int>" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_order_totals_is_one_aggregate_pass(spark, data_root):
    plan = _plan(sales.order_totals_job(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("FileScan parquet") == 1


def test_subject_filter_is_pushed_to_the_scan(spark, data_root):
    plan = _plan(scores.subject_scores_job(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(subject), EqualTo(subject,Physics)]" in plan


@pytest.mark.parametrize("job", [sales.product_monthly_trend_job, sales.monthly_customer_value_job,
                                 sales.vendor_net_revenue_job, sales.discount_impact_by_product_job])
def test_order_lines_are_scanned_once(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("sales_orders.parquet") == 1, plan


def test_share_reads_the_checkpointed_aggregate(spark, data_root):
    plan = _plan(sales.customer_value_share_job(spark, os.path.join(data_root, "sf0.001")))
    assert "sales_orders.parquet" not in plan and "ExistingRDD" in plan


def test_vendor_join_meets_one_row_per_product(spark, data_root):
    plan = _plan(sales.vendor_item_counts_job(spark, os.path.join(data_root, "sf0.001")))
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate(keys=[product" in plan[join_at:]
