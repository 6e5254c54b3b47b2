"""Named jobs over a folder of raw tables: ``job(spark, base_dir) -> DataFrame``.

Each function reads the raw tables under ``base_dir`` with their declared
schemas, builds the models it needs at the default reporting date and
returns its result lazily. Jobs whose purpose is to maintain stored state
(incremental loads, history snapshots, test failures, exports) write to a
fresh folder inside the session's shared working folder and return what they
stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import RunParams
from ledgerflow.functions.masking import mask_columns, surrogate_key
from ledgerflow.operators import anomaly, approx, behaviour, cases, customer, dashboard, engagement, finance, links, quality, revisions, risk
from ledgerflow.operators.fact import FACT_PARTITIONS
from ledgerflow.operators.staging import clean_transactions
from ledgerflow.plans import backfill, erasure
from ledgerflow.plans.marts import MartBuilder
from ledgerflow.sources.raw import RawSources
from ledgerflow.sources.schemas import SOURCE_TABLES
from ledgerflow.sources.store import TableStore


def _marts(spark: SparkSession, base_dir: str, **params) -> MartBuilder:
    return MartBuilder(RawSources(spark, base_dir), RunParams(**params))


# -- staging -----------------------------------------------------------------
def stg_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned customer master, masking off."""
    return _marts(spark, base_dir).stg_customers


def stg_customers_masked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned customer master with the masking columns switched on."""
    return _marts(spark, base_dir, mask=True).stg_customers.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "age",
        "tenure_years",
        "customer_hash",
        "masked_first_name",
        "masked_last_name",
        "masked_email",
    )


def stg_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _marts(spark, base_dir).stg_accounts


def stg_credit_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return _marts(spark, base_dir).stg_credit_loans


def stg_fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _marts(spark, base_dir).stg_fraud_alerts


def stg_kyc_aml(spark: SparkSession, base_dir: str) -> DataFrame:
    return _marts(spark, base_dir).stg_kyc_aml


# -- customer 360 ----------------------------------------------------------------
def customer_account_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer.customer_account_rollup(_marts(spark, base_dir).stg_accounts)


def customer_credit_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer.customer_credit_rollup(_marts(spark, base_dir).stg_credit_loans)


def customer_txn_rollup_3m(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _marts(spark, base_dir)
    return customer.customer_txn_rollup_3m(m.stg_transactions, m.stg_accounts, m.as_of)


DIM_REPORT_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "age",
    "tenure_years",
    "customer_status",
    "risk_rating",
    "country",
    "total_accounts",
    "active_accounts",
    "total_balance",
    "first_account_date",
    "total_credit_products",
    "non_performing_loans",
    "total_debt",
    "avg_credit_utilization",
    "total_transactions_3m",
    "total_spending_3m",
    "total_income_3m",
    "avg_transaction_amount",
    "customer_segment",
    "generation",
    "activity_level",
    "risk_tier",
    "refreshed_at",
)


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the full dimension and returns its stored rows (report columns)."""
    stored = TableStore.for_run(spark, "dim").replace("dim_customers", _marts(spark, base_dir).dim_customers)
    return stored.select(*DIM_REPORT_COLUMNS)


def dormant_account_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active accounts without a transaction in the twelve months before the reporting date."""
    m = _marts(spark, base_dir)
    return customer.dormant_accounts(m.stg_accounts, m.stg_transactions, m.as_of)


def segment_balance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer.segment_balance_summary(_marts(spark, base_dir).dim_customers)


FACT_REPORT_COLUMNS = (
    "transaction_id",
    "account_id",
    "customer_id",
    "transaction_timestamp",
    "transaction_year",
    "transaction_month",
    "transaction_quarter",
    "transaction_day_of_week",
    "transaction_hour",
    "amount",
    "absolute_amount",
    "transaction_direction",
    "merchant_category",
    "account_type",
    "customer_segment",
    "generation",
    "risk_tier",
    "day_type",
    "time_of_day",
    "recency_bucket",
    "created_at",
)


def fct_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrites the fact, partitioned by event year and month, and returns it."""
    store = TableStore.for_run(spark, "fact")
    stored = store.replace("fct_transactions", _marts(spark, base_dir).fct_transactions, FACT_PARTITIONS)
    return stored.select(*FACT_REPORT_COLUMNS)


# -- finance -------------------------------------------------------------------
def financial_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the one-row KPI table in full and returns it."""
    stored = TableStore.for_run(spark, "kpi").replace("financial_kpis", _marts(spark, base_dir).financial_kpis)
    return stored.select(*finance.KPI_COLUMNS)


def deposit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.deposit_totals(_marts(spark, base_dir).stg_accounts)


def loan_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.loan_portfolio(_marts(spark, base_dir).stg_credit_loans)


def monthly_transaction_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _marts(spark, base_dir)
    return finance.monthly_transaction_volumes(m.stg_transactions, m.as_of, m.stg_accounts)


def current_month_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _marts(spark, base_dir)
    return finance.current_month_flows(m.fct_transactions, m.as_of)


def customer_base_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.customer_base_metrics(_marts(spark, base_dir).dim_customers)


LOAN_AGEING_VIEW = "loan_ageing"


def loan_ageing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published as a temporary view (not stored) and read through it."""
    _marts(spark, base_dir).loan_ageing.createOrReplaceTempView(LOAN_AGEING_VIEW)
    return spark.table(LOAN_AGEING_VIEW)


# -- risk ------------------------------------------------------------------------
def loan_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.loan_exposure(_marts(spark, base_dir).stg_credit_loans)


def txn_risk_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return _marts(spark, base_dir).txn_risk_indicators


RISK_REPORT_COLUMNS = (
    "customer_id",
    "customer_segment",
    "age",
    "tenure_years",
    "risk_tier",
    "total_balance",
    "total_credit_exposure",
    "npl_exposure",
    "avg_credit_utilization",
    "debt_to_asset_ratio",
    "max_days_past_due",
    "mortgage_exposure",
    "high_value_txn_3m",
    "atm_withdrawals_3m",
    "calculated_risk_score",
    "calculated_risk_tier",
    "monitoring_category",
    "high_utilization_flag",
    "delinquent_flag",
    "high_international_activity_flag",
    "high_leverage_flag",
)


def customer_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the full risk profile table and returns its report columns."""
    stored = TableStore.for_run(spark, "risk").replace(
        "customer_risk_profile", _marts(spark, base_dir).customer_risk_profile
    )
    return stored.select(*RISK_REPORT_COLUMNS)


def risk_monitoring_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _marts(spark, base_dir)
    return risk.risk_monitoring_watchlist(m.customer_risk_profile, m.stg_kyc_aml, m.stg_fraud_alerts)


def kyc_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.kyc_review_queue(_marts(spark, base_dir).stg_kyc_aml)


def fraud_alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.fraud_alert_summary(_marts(spark, base_dir).stg_fraud_alerts)


# -- engagement ----------------------------------------------------------------
def txn_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _marts(spark, base_dir)
    return behaviour.txn_behavior(m.account_moves, m.stg_accounts, m.as_of)


def product_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.product_usage(_marts(spark, base_dir).stg_accounts).select(*engagement.PRODUCT_COLUMNS)


def category_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _marts(spark, base_dir)
    return behaviour.category_spending(m.account_moves, m.stg_accounts, m.as_of)


def timing_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _marts(spark, base_dir)
    return behaviour.timing_patterns(m.account_moves, m.stg_accounts, m.as_of)


ANALYTICS_REPORT_COLUMNS = (
    "customer_id",
    "customer_segment",
    "tenure_years",
    "total_balance",
    "engagement_score",
    "engagement_tier",
    "total_transactions_12m",
    "transactions_3m",
    "days_since_last_transaction",
    "spending_3m",
    "income_3m",
    "savings_rate_3m",
    "preferred_channel",
    "travel_spending",
    "active_savings_accounts",
    "active_credit_accounts",
    "lifecycle_stage",
    "cross_sell_opportunity",
)


def customer_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the full engagement table and returns its report columns."""
    stored = TableStore.for_run(spark, "engagement").replace(
        "customer_analytics", _marts(spark, base_dir).customer_analytics
    )
    return stored.select(*ANALYTICS_REPORT_COLUMNS)


# -- history -------------------------------------------------------------------
HISTORY_AT = dt.datetime(2023, 11, 15)
MIGRATION_FROM = dt.datetime(2023, 10, 1)
MIGRATION_TO = dt.datetime(2024, 1, 1)


# -- data quality --------------------------------------------------------------
def _raw_sources(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    raw = RawSources(spark, base_dir)
    return {name: raw.table(name) for name in SOURCE_TABLES}


def source_data_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The declared tests on the raw sources; violating rows are stored."""
    store = TableStore.for_run(spark, "tests")
    return quality.run_tests(spark, quality.source_tests(), _raw_sources(spark, base_dir), store)


def _rule_violations(spark: SparkSession, rule: quality.DataTest, tables: dict[str, DataFrame]) -> DataFrame:
    """Run one business rule as a test: store its violating rows and its result, return the rows."""
    store = TableStore.for_run(spark, "tests")
    store.replace("test_results", quality.run_tests(spark, [rule], tables, store))
    return rule.build(tables)


def check_positive_balances(spark: SparkSession, base_dir: str, severity: str = "error") -> DataFrame:
    """Active accounts with a negative balance; the test's result is stored with the given severity."""
    return _rule_violations(spark, quality.positive_balances_rule(severity), {"stg_accounts": _marts(spark, base_dir).stg_accounts})


def check_balance_reconciliation(spark: SparkSession, base_dir: str, severity: str = "error") -> DataFrame:
    """Accounts whose balance is off their ledger by more than 100; the test's result is stored with the given severity."""
    m = _marts(spark, base_dir)
    return _rule_violations(spark, quality.balance_reconciliation_rule(severity), {"stg_accounts": m.stg_accounts, "stg_transactions": m.stg_transactions})


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_key_report(_raw_sources(spark, base_dir))


def null_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_key_report(_raw_sources(spark, base_dir))


def orphan_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphaned child rows of the four declared relationships, stored."""
    report = quality.orphan_key_report(_raw_sources(spark, base_dir))
    return TableStore.for_run(spark, "tests").replace("test_failures/orphan_keys", report)


def duplicate_email_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_email_report(RawSources(spark, base_dir).customers)


def repeated_transaction_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_transaction_ids(RawSources(spark, base_dir).transactions)


def late_arriving_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_arriving_transactions(RawSources(spark, base_dir).transactions)


def account_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawSources(spark, base_dir).accounts
    return raw.select(
        "account_id",
        "customer_id",
        "account_number",
        surrogate_key(["account_id", "customer_id", "account_number"]).alias("surrogate_key"),
    )


# Personal fields redacted in the customer export.
EXPORT_MASKED = ("first_name", "last_name", "email", "phone_number", "address_line_1", "address_line_2", "postal_code")
EXPORT_COLUMNS = (
    "customer_id",
    *EXPORT_MASKED,
    "city",
    "country",
    "age",
    "customer_segment",
    "risk_tier",
    "total_balance",
)


def masked_customer_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension with personal fields redacted in place, written out."""
    dim = _marts(spark, base_dir).dim_customers.select(*EXPORT_COLUMNS)
    export = mask_columns(dim, EXPORT_MASKED)
    return TableStore.for_run(spark, "export").replace("customer_export", export)


# -- backfill, approximate and anomaly reports ------------------------------------
BACKFILL_FIRST = dt.date(2023, 2, 28)
BACKFILL_LAST = dt.date(2024, 1, 31)


def monthly_kpi_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The finance report rebuilt at each month-end from February 2023 to January 2024."""
    dates = backfill.month_ends(BACKFILL_FIRST, BACKFILL_LAST)
    stored = backfill.backfill_kpis(RawSources(spark, base_dir), TableStore.for_run(spark, "backfill"), dates)
    return stored.select(
        "report_month",
        "total_deposits",
        "total_loan_portfolio",
        "npl_ratio",
        "current_month_transactions",
        "current_month_inflow",
        "current_month_outflow",
        "active_customers",
        "premium_customers",
        "high_risk_customers",
        "avg_customer_tenure",
    )


def approx_monthly_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_monthly_active_accounts(_marts(spark, base_dir).fct_transactions)


def approx_amount_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(_marts(spark, base_dir).stg_transactions)


def transaction_anomaly_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions unusual for their account or customer, with their signals."""
    m = _marts(spark, base_dir)
    return anomaly.transaction_anomalies(m.stg_transactions, m.stg_accounts, m.stg_fraud_alerts)


def kpi_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each finance KPI of the rebuilt months beside its value of the month before."""
    dates = backfill.month_ends(BACKFILL_FIRST, BACKFILL_LAST)
    return finance.kpi_changes(backfill.backfill_kpis(RawSources(spark, base_dir), TableStore.for_run(spark, "backfill"), dates))


def reported_flow_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly flows as they were known at each later month-end."""
    raw = RawSources(spark, base_dir).transactions
    return revisions.reported_flow_revisions(clean_transactions(raw), raw)


# -- investigations and dashboards ------------------------------------------------
def linked_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of customers that share contact details, directly or through others."""
    return links.linked_customers(_marts(spark, base_dir).stg_customers, TableStore.for_run(spark, "links"))


def fraud_case_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One prioritised case file per open fraud alert."""
    m = MartBuilder(RawSources(spark, base_dir), store=TableStore.for_run(spark, "cases"))
    return cases.fraud_case_files(m.stg_fraud_alerts, m.stg_transactions, m.customer_risk_profile, m.stg_kyc_aml)


def customer_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value, engagement, risk and opportunities of active customers by segment and generation."""
    m = MartBuilder(RawSources(spark, base_dir), store=TableStore.for_run(spark, "dashboard"))
    return dashboard.customer_dashboard(m.dim_customers, m.customer_analytics, m.customer_risk_profile)
