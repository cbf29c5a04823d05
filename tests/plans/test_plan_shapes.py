"""Physical plan checks that catch performance regressions only visible on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tillhouse.jobs import JOBS
from tillhouse.operators.ordered import KeyRangePartitioner, number_rows
from tillhouse.session import overridden


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(job_name):
        JOBS[job_name](spark, f"{data_root}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run_by(spark, data_root):
    """Provide a function that runs a job and returns the physical plans of all its queries."""

    def get_plans_by_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        latest = store.executionsList(max(0, store.executionsCount() - 100), 100)
        executions = map(latest.apply, range(latest.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    def capture_plans(job_name):
        last_id = max(get_plans_by_id(), default=-1)
        with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
            JOBS[job_name](spark, f"{data_root}/sf0.001").collect()
        return "".join(
            plan
            for execution_id, plan in get_plans_by_id().items()
            if execution_id > last_id
        )

    return capture_plans


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("sales_by_status", "l_orderkey"),
        ("orders_with_lines", "l_partkey"),
        ("account_running_totals", "payload"),
        ("purchase_last_click", "payload"),
        ("conversion_funnel", "payload"),
        ("rolling_active_accounts", "event_type"),
        ("promotion_sales", "unit_price"),
        ("product_daily_trend", "unit_price"),
        ("products_bought_together", "unit_price"),
    ],
)
def test_columns_are_pruned_and_joins_use_keys(plan_of, at_both_scales, name, unneeded):
    plan = plan_of(name)
    scans = re.findall(r"ReadSchema: .*", plan)
    assert scans and not any(unneeded in scan for scan in scans)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize("name", ["orders_date_extract", "customers_kept_lost_gained"])
def test_date_filter_is_pushed_down(plan_of, name):
    assert re.search(r"PushedFilters: .*LessThan\(o_orderdate", plan_of(name))


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("order_quality_report", "lineitem", 4),
        ("products_bought_together", "checkouts", 1),
        ("checkout_risk_signals", "checkouts", 1),
    ],
)
def test_large_table_scan_count_is_bounded(plans_run_by, at_scale, name, table, most):
    assert (
        0
        < len(re.findall(rf"Location: .*/{table}\.parquet", plans_run_by(name)))
        <= most
    )


def test_risk_signals_intermediate_scan_count_is_bounded(plans_run_by, at_scale):
    # Two sort orders take three passes each (sample, scan, aggregate blocks), plus one to write arrivals.
    scans = re.findall(r"Location: .*/timeline-", plans_run_by("checkout_risk_signals"))
    assert 0 < len(scans) <= 7


def test_compaction_reads_each_month_of_small_files_once(plans_run_by):
    plans = plans_run_by("activity_table_compaction")
    scan_pattern = (
        r"Location: .*/small/received_date=(\d+-\d+).*\n(?:.+\n)*?ReadSchema: .*payload"
    )
    months = re.findall(scan_pattern, plans)
    assert months and len(months) == len(set(months))
    assert "PushedAggregation: [COUNT(*)]" in plans


def test_dedup_does_not_use_payload_as_shuffle_key(plans_run_by):
    keys = re.findall(r"hashpartitioning\(.*", plans_run_by("stream_dedup_events"))
    assert any("event_id" in key for key in keys) and not any(
        "payload" in key for key in keys
    )


def test_top_orders_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_orders_overall")
    assert "row_number(), 3, Partial" in plan_of("top_orders_per_customer")


@pytest.mark.parametrize(
    "name", ["payload_typed_columns", "payload_key_profile", "top_search_terms"]
)
def test_payloads_are_parsed_once(plan_of, name):
    assert plan_of(name).count('{"items":[') == 1


def test_global_row_numbering_avoids_nested_loop_join(spark, at_scale, capsys):
    number_rows(spark.range(1000), ["id"], "number").explain()
    assert "NestedLoopJoin" not in capsys.readouterr().out


def test_range_partitioner_handles_single_key_with_many_shuffle_partitions(
    spark, at_scale
):
    df = spark.range(50_000, numPartitions=2).withColumn("key", F.lit(0))
    with overridden(spark, {"spark.sql.shuffle.partitions": "20000"}):
        numbered_df = KeyRangePartitioner(df, ["key"], ["id"]).scan(
            df, totals={"place": F.lit(1)}
        )
        assert numbered_df.filter(F.col("place") == F.col("id") + 1).count() == 50_000
