"""Declared schemas of the input tables and of the published marts."""

_ORDER_FIELDS = """
    order_id string, customer_id string, order_timestamp timestamp_ntz,
    gross_order_value double, discount_amount double, cogs_amount double, refund_amount double,
    order_status string
"""

INPUTS = {
    "raw_customers": """
        customer_id string, signup_timestamp timestamp_ntz, acquisition_channel_id string,
        country_code string
    """,
    "raw_orders": _ORDER_FIELDS,
    "raw_channel_spend": "spend_month date, acquisition_channel_id string, marketing_spend double",
    "order_revisions": f"""
        revision_id bigint, revised_at timestamp_ntz, is_deleted boolean, {_ORDER_FIELDS}
    """,
    "order_csv_lines": "line_id bigint, file_name string, line_number bigint, line_text string",
    "landing_visits": """
        visit_id bigint, customer_id string, visit_timestamp timestamp_ntz, landing_url string
    """,
    "valuation_segments": """
        segment_id bigint, acquisition_channel_id string, planned_customers bigint,
        hazard_mult double, ci_width double, m0 double, aov_margin double, cac double
    """,
    "dim_acquisition_channel": """
        acquisition_channel_id string, channel_name string, channel_type string
    """,
    "dim_scenario_params": "param_id bigint, wacc_hurdle_rate double, margin_multiplier double",
    "utm_rules": """
        rule_id bigint, utm_source string, utm_medium string, acquisition_channel_id string
    """,
}

RAW_TABLES = ("raw_customers", "raw_orders", "raw_channel_spend")

STAGED_ORDERS = """
    order_id string, customer_id string, order_timestamp timestamp_ntz, order_month date,
    gross_order_value decimal(12,2), discount_amount decimal(12,2), cogs_amount decimal(12,2),
    refund_amount decimal(12,2), order_status string
"""

ORDER_LEDGER = """
    order_id string, order_source string, customer_id string, order_timestamp timestamp_ntz,
    gross_order_value decimal(12,2), discount_amount decimal(12,2), cogs_amount decimal(12,2),
    refund_amount decimal(12,2), order_status string, gross_contribution_margin decimal(18,2),
    cohort_month date, acquisition_channel_id string, is_paid_acquisition boolean
"""

PRICED_ORDERS = f"""
    {STAGED_ORDERS}, net_order_revenue decimal(18,2), gross_contribution_margin decimal(18,2)
"""

ORDER_FACT = """
    order_id string, customer_id string, cohort_month date, order_month date,
    acquisition_channel_id string, is_paid_acquisition boolean, order_timestamp timestamp_ntz,
    cohort_month_index int, customer_order_sequence bigint, days_since_prior_order bigint,
    gross_order_value decimal(12,2), discount_amount decimal(12,2), refund_amount decimal(12,2),
    cogs_amount decimal(12,2), net_order_revenue decimal(18,2),
    gross_contribution_margin decimal(18,2)
"""

PAYBACK_MART = """
    cohort_month date, acquisition_channel_id string, cohort_month_index int,
    cohort_starting_customers bigint, active_retained_customers bigint, retention_rate double,
    period_net_margin decimal(18,2), cumulative_net_margin decimal(18,2), channel_cac double,
    cumulative_margin_ltv double, net_capital_recovery_dollars double,
    cumulative_ltv_to_cac_ratio double, payback_status string
"""

SURVIVAL_INPUT = """
    customer_id string, acquisition_channel_id string, is_paid_acquisition boolean,
    cohort_month date, m0_gross_order_value decimal(12,2), m0_discount_share double,
    lifetime_orders_count bigint, lifetime_margin_total decimal(18,2),
    observed_duration_t decimal(18,2), event_churned_e int
"""

STAGED_SPEND = (
    "spend_month date, acquisition_channel_id string, marketing_spend decimal(12,2)"
)

SURVIVAL_CURVES = """
    acquisition_channel_id string, tenure_month_t int, survival_probability_s_t double,
    ci_lower_bound double, ci_upper_bound double
"""

DCF_PROJECTIONS = """
    acquisition_channel_id string, forecast_month_t int, weibull_survival_s_t double,
    expected_period_margin double, discount_factor double, discounted_period_margin double,
    cumulative_undiscounted_ltv double, cumulative_dcf_ltv double, allocated_cac double,
    dcf_ltv_to_cac_ratio double, undiscounted_payback_flag int, dcf_payback_flag int
"""

COX_EXPORT = """
    covariate string, coef double, hazard_ratio_exp_coef double, `se(coef)` double, p double,
    `-log2(p)` double
"""
