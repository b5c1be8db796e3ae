"""Jobs paired with the SQL that states their result."""

from retail_metrics.plans import current, customers, inventory, month_refresh, products, quality, reports, revenue, status, warehouse

CASES = {
    "daily_report": (reports.daily_report, reports.DAILY_REPORT_SQL),
    "customers_latest": (current.customers_latest, current.CUSTOMERS_LATEST_SQL),
    "orders_latest": (current.orders_latest, current.ORDERS_LATEST_SQL),
    "order_lines_latest": (current.order_lines_latest, current.ORDER_LINES_LATEST_SQL),
    "order_lines_latest_per_order": (
        current.order_lines_latest_per_order,
        current.ORDER_LINES_LATEST_PER_ORDER_SQL,
    ),
    "products_latest": (current.products_latest, current.PRODUCTS_LATEST_SQL),
    "stock_latest": (current.stock_latest, current.STOCK_LATEST_SQL),
    "refunds_latest": (current.refunds_latest, current.REFUNDS_LATEST_SQL),
    "customer_first_purchase": (customers.customer_first_purchase, customers.CUSTOMER_FIRST_PURCHASE_SQL),
    "cohort_sizes": (customers.cohort_sizes, customers.COHORT_SIZES_SQL),
    "fct_cohort_ltv": (customers.fct_cohort_ltv, customers.FCT_COHORT_LTV_SQL),
    "ltv_by_days_report": (customers.ltv_by_days_report, customers.LTV_BY_DAYS_REPORT_SQL),
    "cohort_ltv_by_horizon": (customers.cohort_ltv_by_horizon, customers.COHORT_LTV_BY_HORIZON_SQL),
    "cohort_retention": (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    "order_revenue": (customers.order_revenue, customers.ORDER_REVENUE_SQL),
    "customer_lifespan": (customers.customer_lifespan, customers.CUSTOMER_LIFESPAN_SQL),
    "repeat_purchase_gaps": (customers.repeat_purchase_gaps, customers.REPEAT_PURCHASE_GAPS_SQL),
    "monthly_cohort_retention_matrix": (
        customers.monthly_cohort_retention_matrix,
        customers.MONTHLY_COHORT_RETENTION_MATRIX_SQL,
    ),
    "order_customer_type": (customers.order_customer_type, customers.ORDER_CUSTOMER_TYPE_SQL),
    "monthly_customers": (customers.monthly_customers, customers.MONTHLY_CUSTOMERS_SQL),
    "retention_rate": (customers.retention_rate, customers.RETENTION_RATE_SQL),
    "retention_curve": (customers.retention_curve, customers.RETENTION_CURVE_SQL),
    "new_vs_repeat_revenue_monthly": (
        customers.new_vs_repeat_revenue_monthly,
        customers.NEW_VS_REPEAT_REVENUE_MONTHLY_SQL,
    ),
    "customer_summary": (customers.customer_summary, customers.CUSTOMER_SUMMARY_SQL),
    "top_customers": (customers.top_customers, customers.TOP_CUSTOMERS_SQL),
    "signup_conversion": (customers.signup_conversion, customers.SIGNUP_CONVERSION_SQL),
}



CASES.update(
    {
        "dim_customer": (warehouse.dim_customer, warehouse.DIM_CUSTOMER_SQL),
        "dim_product": (warehouse.dim_product, warehouse.DIM_PRODUCT_SQL),
        "dim_date": (warehouse.dim_date, warehouse.DIM_DATE_SQL),
        "fct_orders": (warehouse.fct_orders, warehouse.FCT_ORDERS_SQL),
        "fct_order_items": (warehouse.fct_order_items, warehouse.FCT_ORDER_ITEMS_SQL),
        "fct_returns": (warehouse.fct_returns, warehouse.FCT_RETURNS_SQL),
        "fct_inventory_daily": (warehouse.fct_inventory_daily, warehouse.FCT_INVENTORY_DAILY_SQL),
        "fct_revenue_daily": (warehouse.fct_revenue_daily, warehouse.FCT_REVENUE_DAILY_SQL),
        "refund_eligibility": (warehouse.refund_eligibility, warehouse.REFUND_ELIGIBILITY_SQL),
        "customer_quarantine": (warehouse.customer_quarantine, warehouse.CUSTOMER_QUARANTINE_SQL),
        "product_price_history": (warehouse.product_price_history, warehouse.PRODUCT_PRICE_HISTORY_SQL),
        "monthly_revenue": (revenue.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
        "monthly_aov": (revenue.monthly_aov, revenue.MONTHLY_AOV_SQL),
        "cumulative_monthly_revenue": (revenue.cumulative_monthly_revenue, revenue.CUMULATIVE_MONTHLY_REVENUE_SQL),
        "daily_revenue_moving_average": (
            revenue.daily_revenue_moving_average,
            revenue.DAILY_REVENUE_MOVING_AVERAGE_SQL,
        ),
        "coupon_revenue": (revenue.coupon_revenue, revenue.COUPON_REVENUE_SQL),
        "coupon_usage_monthly": (revenue.coupon_usage_monthly, revenue.COUPON_USAGE_MONTHLY_SQL),
        "currency_mix": (revenue.currency_mix, revenue.CURRENCY_MIX_SQL),
        "revenue_by_category_month": (revenue.revenue_by_category_month, revenue.REVENUE_BY_CATEGORY_MONTH_SQL),
        "revenue_by_channel_month": (revenue.revenue_by_channel_month, revenue.REVENUE_BY_CHANNEL_MONTH_SQL),
        "revenue_by_country_month": (revenue.revenue_by_country_month, revenue.REVENUE_BY_COUNTRY_MONTH_SQL),
        "gross_margin_by_category": (revenue.gross_margin_by_category, revenue.GROSS_MARGIN_BY_CATEGORY_SQL),
        "return_rate_monthly": (revenue.return_rate_monthly, revenue.RETURN_RATE_MONTHLY_SQL),
        "top_products_monthly": (revenue.top_products_monthly, revenue.TOP_PRODUCTS_MONTHLY_SQL),
        "refund_reason_summary": (revenue.refund_reason_summary, revenue.REFUND_REASON_SUMMARY_SQL),
        "refund_lag_histogram": (revenue.refund_lag_histogram, revenue.REFUND_LAG_HISTOGRAM_SQL),
        "line_price_at_order_date": (revenue.line_price_at_order_date, revenue.LINE_PRICE_AT_ORDER_DATE_SQL),
        "inventory_alerts_report": (inventory.inventory_alerts_report, inventory.INVENTORY_ALERTS_REPORT_SQL),
        "allocated_stock_alerts": (inventory.allocated_stock_alerts, inventory.ALLOCATED_STOCK_ALERTS_SQL),
        "alert_counts": (inventory.alert_counts, inventory.ALERT_COUNTS_SQL),
        "alerts_by_category": (inventory.alerts_by_category, inventory.ALERTS_BY_CATEGORY_SQL),
        "stock_days_of_supply": (inventory.stock_days_of_supply, inventory.STOCK_DAYS_OF_SUPPLY_SQL),
    }
)

CASES.update(
    {
        "feed_null_profile": (quality.feed_null_profile, quality.FEED_NULL_PROFILE_SQL),
        "duplicate_key_summary": (quality.duplicate_key_summary, quality.DUPLICATE_KEY_SUMMARY_SQL),
        "duplicate_order_keys": (quality.duplicate_order_keys, quality.DUPLICATE_ORDER_KEYS_SQL),
        "orphan_references": (quality.orphan_references, quality.ORPHAN_REFERENCES_SQL),
        "late_arrivals": (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
        "text_value_audit": (quality.text_value_audit, quality.TEXT_VALUE_AUDIT_SQL),
        "load_audit": (quality.load_audit, quality.LOAD_AUDIT_SQL),
        "price_change_summary": (quality.price_change_summary, quality.PRICE_CHANGE_SUMMARY_SQL),
        "table_rule_check": (quality.table_rule_check, quality.TABLE_RULE_CHECK_SQL),
        "order_current_status": (status.order_current_status, status.ORDER_CURRENT_STATUS_SQL),
        "order_status_funnel": (status.order_status_funnel, status.ORDER_STATUS_FUNNEL_SQL),
        "fulfillment_durations": (status.fulfillment_durations, status.FULFILLMENT_DURATIONS_SQL),
        "order_flow_violations": (status.order_flow_violations, status.ORDER_FLOW_VIOLATIONS_SQL),
        "kpi_summary": (reports.kpi_summary, reports.KPI_SUMMARY_SQL),
        "kpi_summary_order_grain": (reports.kpi_summary_order_grain, reports.KPI_SUMMARY_ORDER_GRAIN_SQL),
    }
)

CASES.update(
    {
        "products_bought_together": (products.products_bought_together, products.PRODUCTS_BOUGHT_TOGETHER_SQL),
        "product_abc_classes": (products.product_abc_classes, products.PRODUCT_ABC_CLASSES_SQL),
        "price_change_effect": (products.price_change_effect, products.PRICE_CHANGE_EFFECT_SQL),
        "revenue_restatements": (revenue.revenue_restatements, revenue.REVENUE_RESTATEMENTS_SQL),
        "stockout_periods": (inventory.stockout_periods, inventory.STOCKOUT_PERIODS_SQL),
        "daily_order_backlog": (status.daily_order_backlog, status.DAILY_ORDER_BACKLOG_SQL),
        "warehouse_month_refresh": (month_refresh.warehouse_month_refresh, month_refresh.WAREHOUSE_MONTH_REFRESH_SQL),
        "segment_migration": (customers.segment_migration, customers.SEGMENT_MIGRATION_SQL),
    }
)
