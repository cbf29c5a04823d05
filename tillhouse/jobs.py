"""Job registry, keyed by job name."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tillhouse.models.demand import brand_demand_forecast
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.returns import return_risk_model
from tillhouse.models.segments import account_segments
from tillhouse.plans.accounts.history import account_version_history
from tillhouse.plans.accounts.lookalikes import lookalike_accounts
from tillhouse.plans.accounts.purge import deleted_account_purge
from tillhouse.plans.accounts.snapshot import account_snapshot_merge
from tillhouse.plans.activity.anomalies import traffic_anomaly_report
from tillhouse.plans.activity.compaction import activity_table_compaction
from tillhouse.plans.activity.daily_summary import daily_activity_refresh
from tillhouse.plans.activity.deliveries import feed_delivery_report
from tillhouse.plans.activity.engagement import (
    conversion_funnel,
    rolling_active_accounts,
    weekly_retention_cohorts,
)
from tillhouse.plans.activity.latency_spikes import account_history_function
from tillhouse.plans.activity.monitoring import (
    activity_column_profile,
    approx_active_devices,
    approx_hot_keys,
    approx_latency_quantiles,
)
from tillhouse.plans.activity.payloads import (
    payload_key_profile,
    payload_typed_columns,
    top_search_terms,
)
from tillhouse.plans.activity.timelines import (
    account_running_totals,
    purchase_last_click,
    restated_sessions,
    signed_out_attribution,
)
from tillhouse.plans.activity.visit_paths import frequent_visit_paths
from tillhouse.plans.graphs.accounts import identity_groups, referral_chains
from tillhouse.plans.graphs.catalogue import category_tree_rollup, product_pagerank
from tillhouse.plans.orders.customers import (
    customer_rfm_scores,
    customers_kept_lost_gained,
)
from tillhouse.plans.orders.export import orders_export
from tillhouse.plans.orders.extracts import (
    orders_date_extract,
    orders_with_lines,
    orders_without_lines,
    top_orders_overall,
    top_orders_per_customer,
)
from tillhouse.plans.orders.quality import order_quality_report
from tillhouse.plans.orders.reports import (
    order_value_percentiles,
    revenue_rollup_by_region,
    sales_by_status,
)
from tillhouse.plans.orders.suppliers import supplier_scorecard
from tillhouse.plans.payments.reconciliation import payment_reconciliation
from tillhouse.plans.payments.settlement_files import payment_file_load
from tillhouse.plans.sales.order_lines import basket_fact_load
from tillhouse.plans.sales.products import (
    product_daily_trend,
    products_bought_together,
    promotion_sales,
)
from tillhouse.plans.sales.release import masked_order_release
from tillhouse.plans.sales.repeat_purchases import repeat_purchase_survival
from tillhouse.plans.sales.revenue import daily_revenue_report
from tillhouse.plans.sales.risk_signals import checkout_risk_signals
from tillhouse.streaming.journeys import (
    stream_abandoned_carts,
    stream_click_purchase_join,
)
from tillhouse.streaming.ledgers import stream_brand_totals, stream_dedup_events
from tillhouse.streaming.windows import (
    stream_session_counts,
    stream_sliding_counts,
    stream_tumbling_counts,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        sales_by_status,
        orders_date_extract,
        orders_export,
        revenue_rollup_by_region,
        orders_with_lines,
        orders_without_lines,
        top_orders_overall,
        top_orders_per_customer,
        customers_kept_lost_gained,
        order_quality_report,
        customer_rfm_scores,
        order_value_percentiles,
        supplier_scorecard,
        account_running_totals,
        payload_typed_columns,
        payload_key_profile,
        purchase_last_click,
        account_history_function,
        daily_activity_refresh,
        activity_column_profile,
        conversion_funnel,
        weekly_retention_cohorts,
        rolling_active_accounts,
        top_search_terms,
        approx_active_devices,
        approx_latency_quantiles,
        approx_hot_keys,
        feed_delivery_report,
        signed_out_attribution,
        restated_sessions,
        frequent_visit_paths,
        traffic_anomaly_report,
        activity_table_compaction,
        account_snapshot_merge,
        account_version_history,
        deleted_account_purge,
        lookalike_accounts,
        daily_revenue_report,
        basket_fact_load,
        promotion_sales,
        products_bought_together,
        product_daily_trend,
        checkout_risk_signals,
        repeat_purchase_survival,
        masked_order_release,
        payment_file_load,
        payment_reconciliation,
        identity_groups,
        category_tree_rollup,
        referral_chains,
        product_pagerank,
        stream_tumbling_counts,
        stream_sliding_counts,
        stream_session_counts,
        stream_dedup_events,
        stream_click_purchase_join,
        stream_abandoned_carts,
        stream_brand_totals,
        return_risk_model,
        account_segments,
        product_recommendations,
        brand_demand_forecast,
    )
}


def plain_sql(job: Job) -> str | None:
    """Return the reference DuckDB query from the package of ``job``, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
