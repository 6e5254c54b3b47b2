"""Finance marts: deposits, loan book, flows, customer base and the KPI row.

Each building block is a single global or grouped aggregate. The KPI report
combines its one-row blocks by stacking them (``unionByName``) and folding
the stack with one more aggregate, so no join is needed to put single rows
side by side.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_AS_OF, default_run_ts
from ledgerflow.functions.dates import add_months, business_days, month_start, on_or_after, ts_literal
from ledgerflow.functions.logic import count_where, ladder, ratio_or, zero_if_null
from ledgerflow.functions.masking import MASKED_LOAN_ID
from ledgerflow.operators.customer import MONEY_SUM, fact_rows_per_transaction, open_loans


def _debit():
    return F.col("transaction_direction") == "DEBIT"


def _credit():
    return F.col("transaction_direction") == "CREDIT"


def _amount():
    return F.col("absolute_amount")


def _ts():
    return F.col("transaction_timestamp")



def deposit_totals(stg_accounts: DataFrame) -> DataFrame:
    """Balances of active current, savings and all accounts, and their count."""
    active = F.col("is_active")
    kind = F.col("account_type")
    balance = F.col("balance")
    return stg_accounts.agg(
        zero_if_null(F.sum(F.when(active & (kind == "CURRENT"), balance)), MONEY_SUM).alias("current_account_balances"),
        zero_if_null(F.sum(F.when(active & (kind == "SAVINGS"), balance)), MONEY_SUM).alias("savings_account_balances"),
        zero_if_null(F.sum(F.when(active, balance)), MONEY_SUM).alias("total_deposits"),
        count_where(active).alias("total_active_accounts"),
    )


def loan_portfolio(stg_loans: DataFrame) -> DataFrame:
    """Open loan book: balances by performance, count and mean rate."""
    status = F.col("loan_status")
    outstanding = F.col("outstanding_balance")
    return open_loans(stg_loans).agg(
        F.sum(outstanding).alias("total_loan_portfolio"),
        zero_if_null(F.sum(F.when(status == "ACTIVE", outstanding).otherwise(0)), MONEY_SUM).alias("performing_loans"),
        zero_if_null(F.sum(F.when(status != "ACTIVE", outstanding).otherwise(0)), MONEY_SUM).alias(
            "non_performing_loans"
        ),
        F.lit(0).alias("severely_delinquent_loans"),
        F.count(F.lit(1)).alias("total_loan_accounts"),
        F.avg("interest_rate").cast("double").alias("avg_interest_rate"),
    )


def monthly_transaction_volumes(moves: DataFrame, as_of: dt.date = DEFAULT_AS_OF, stg_accounts: DataFrame | None = None) -> DataFrame:
    """Per event month since ``as_of`` minus 12 months (future months included).

    ``moves`` are fact rows, or staged transactions together with ``stg_accounts``.
    """
    return monthly_volumes(moves.where(on_or_after(moves.columns, "transaction_timestamp", add_months(as_of, -12))), stg_accounts)


def monthly_volumes(moves: DataFrame, stg_accounts: DataFrame | None = None) -> DataFrame:
    """Count, outflow, inflow, mean size and exact distinct accounts per month.

    Aggregated per month and account first. Staged transactions meet their
    accounts only then, each counting once per fact row it would make.
    """
    amount, rows = F.col("absolute_amount"), F.lit(1)
    per_account = moves.groupBy(F.trunc("transaction_timestamp", "month").alias("transaction_month"), "account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(amount).alias("sized"),
        F.sum(amount).alias("moved"),
        F.sum(F.when(_debit(), amount).otherwise(0)).alias("outflow"),
        F.sum(F.when(_credit(), amount).otherwise(0)).alias("inflow"),
    )
    if stg_accounts is not None:
        per_account, rows = per_account.join(fact_rows_per_transaction(stg_accounts), "account_id"), F.col("fact_rows")
    total = lambda column: F.sum(F.col(column) * rows)
    return per_account.groupBy("transaction_month").agg(
        total("n").alias("transaction_count"),
        zero_if_null(total("outflow"), MONEY_SUM).alias("total_outflow"),
        zero_if_null(total("inflow"), MONEY_SUM).alias("total_inflow"),
        (total("moved") / total("sized")).cast("decimal(22,6)").cast("double").alias("avg_transaction_amount"),
        F.count("account_id").alias("active_accounts"),
    )


def current_month_flows(fct: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Count, outflow and inflow since the first day of the reporting month.

    Sums are NULL when there is no row at all, 0 when rows exist but none of
    that direction.
    """
    amount = F.col("absolute_amount")
    return (
        fct.where(on_or_after(fct.columns, "transaction_timestamp", month_start(as_of)))
        .agg(
            F.count(F.lit(1)).alias("current_month_transactions"),
            F.sum(F.when(_debit(), amount).otherwise(0)).cast(MONEY_SUM).alias("current_month_outflow"),
            F.sum(F.when(_credit(), amount).otherwise(0)).cast(MONEY_SUM).alias("current_month_inflow"),
        )
    )


def customer_base_metrics(dim: DataFrame) -> DataFrame:
    """Counts and means over ACTIVE customers of the dimension."""
    segment = F.col("customer_segment")
    return (
        dim.where(F.col("customer_status") == "ACTIVE")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count(F.lit(1)).alias("active_customers"),
            count_where(segment == "PREMIUM").alias("premium_customers"),
            count_where(segment == "AFFLUENT").alias("affluent_customers"),
            count_where(F.col("risk_tier") == "HIGH_RISK").alias("high_risk_customers"),
            F.avg("total_balance").cast("double").alias("avg_customer_balance"),
            F.avg("tenure_years").cast("double").alias("avg_customer_tenure"),
        )
    )


KPI_COLUMNS = (
    "report_month",
    "current_account_balances",
    "savings_account_balances",
    "total_deposits",
    "total_loan_portfolio",
    "net_deposits",
    "performing_loans",
    "non_performing_loans",
    "severely_delinquent_loans",
    "npl_ratio",
    "charge_off_ratio",
    "avg_interest_rate",
    "loan_to_deposit_ratio",
    "current_month_transactions",
    "current_month_inflow",
    "current_month_outflow",
    "net_flow",
    "total_customers",
    "active_customers",
    "premium_customers",
    "affluent_customers",
    "high_risk_customers",
    "avg_customer_balance",
    "avg_customer_tenure",
    "total_active_accounts",
    "total_loan_accounts",
    "accounts_per_customer",
    "high_risk_customer_ratio",
    "refreshed_at",
)


def side_by_side(rows: list[DataFrame]) -> DataFrame:
    """Put one-row frames with disjoint columns side by side as one row.

    The frames are stacked with missing columns as NULL and folded with
    ``max``, which ignores the NULL padding; column types are preserved.
    """
    names = [c for df in rows for c in df.columns]
    if len(names) != len(set(names)):
        raise ValueError("one-row frames must have disjoint columns")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def financial_kpis(
    deposits: DataFrame,
    loans: DataFrame,
    flows: DataFrame,
    base: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Exactly one row for the reporting month with derived ratios."""
    row = side_by_side([deposits, loans, flows, base])
    portfolio = F.col("total_loan_portfolio")
    return row.select(
        F.lit(month_start(as_of)).alias("report_month"),
        "current_account_balances",
        "savings_account_balances",
        "total_deposits",
        "total_loan_portfolio",
        (F.col("total_deposits") - portfolio).alias("net_deposits"),
        "performing_loans",
        "non_performing_loans",
        "severely_delinquent_loans",
        ratio_or(F.col("non_performing_loans"), portfolio, 0).cast("double").alias("npl_ratio"),
        ratio_or(F.col("severely_delinquent_loans"), portfolio, 0).cast("double").alias("charge_off_ratio"),
        "avg_interest_rate",
        ratio_or(portfolio, F.col("total_deposits"), 0).cast("double").alias("loan_to_deposit_ratio"),
        "current_month_transactions",
        "current_month_inflow",
        "current_month_outflow",
        (F.col("current_month_inflow") - F.col("current_month_outflow")).alias("net_flow"),
        "total_customers",
        "active_customers",
        "premium_customers",
        "affluent_customers",
        "high_risk_customers",
        "avg_customer_balance",
        "avg_customer_tenure",
        "total_active_accounts",
        "total_loan_accounts",
        ratio_or(F.col("total_active_accounts"), F.col("active_customers"), 0)
        .cast("double")
        .alias("accounts_per_customer"),
        ratio_or(F.col("high_risk_customers"), F.col("total_customers"), 0)
        .cast("double")
        .alias("high_risk_customer_ratio"),
        ts_literal(run_ts or default_run_ts(as_of)).alias("refreshed_at"),
    )


def build_financial_kpis(
    stg_accounts: DataFrame,
    stg_loans: DataFrame,
    fct: DataFrame,
    dim: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    return financial_kpis(
        deposit_totals(stg_accounts),
        loan_portfolio(stg_loans),
        current_month_flows(fct, as_of),
        customer_base_metrics(dim),
        as_of,
        run_ts,
    )


def loan_tenure_category(business: Column) -> Column:
    return ladder([(business > 730, "Long Term"), (business > 365, "Medium Term")], "Short Term")


def loan_ageing(
    stg_loans: DataFrame, as_of: dt.date = DEFAULT_AS_OF, mask: bool = False, convention: str = "sunday_one"
) -> DataFrame:
    """Active loans aged from record creation in business and calendar days."""
    created = F.to_date("created_at")
    today = F.lit(as_of)
    business = business_days(created, today, convention)
    return (
        stg_loans.where(F.col("loan_status") == "ACTIVE")
        .select(
            "loan_id",
            "customer_id",
            "loan_type",
            "loan_amount",
            "outstanding_balance",
            business.alias("loan_age_business_days"),
            (F.lit(MASKED_LOAN_ID) if mask else F.col("loan_id")).alias("masked_loan_id"),
            F.datediff(today, created).alias("loan_age_calendar_days"),
            loan_tenure_category(business).alias("loan_tenure_category"),
            "created_at",
            "updated_at",
        )
    )


def kpi_changes(kpi_history: DataFrame) -> DataFrame:
    """Each measure of the monthly reports with its value one calendar month earlier and the change.

    A month that the history lacks leaves its successor without a previous value.
    """
    measures = [c for c in kpi_history.columns if c not in ("report_month", "refreshed_at")]
    numbers = kpi_history.select(F.col("report_month").cast("date").alias("report_month"), *[F.col(c).cast("double").alias(c) for c in measures])
    values = numbers.unpivot("report_month", measures, "measure", "value")
    months = Window.partitionBy("measure").orderBy("report_month")
    follows = F.lag("report_month").over(months) == F.add_months("report_month", -1)
    paired = values.withColumn("previous_value", F.when(follows, F.lag("value").over(months)))
    change = F.col("value") - F.col("previous_value")
    ratio = F.when(F.col("previous_value") != 0, change / F.abs("previous_value"))
    figures = {"value": F.col("value"), "previous_value": F.col("previous_value"), "change": change, "change_ratio": ratio}
    return paired.select("report_month", "measure", *[F.round(v, 6).alias(c) for c, v in figures.items()])
