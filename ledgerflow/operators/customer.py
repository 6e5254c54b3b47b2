"""Customer 360: account, credit and transaction rollups and the dimension.

Every rollup aggregates *before* it is joined, so the dimension's joins are
one-to-one on ``customer_id`` and never fan out. Transaction rollups first
aggregate per account (Spark combines map-side, so an account holding a large
share of the feed shrinks to one row per input partition) and only then meet
the account table, which carries the owner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_AS_OF, default_run_ts
from ledgerflow.functions.dates import add_months, midnight, on_or_after, ts_literal
from ledgerflow.functions.logic import count_where, ladder, zero_if_null

MONEY_SUM = "decimal(28,2)"


def open_loans(stg_loans: DataFrame) -> DataFrame:
    """Loans that are not closed; a NULL status is excluded too."""
    return stg_loans.where(F.col("loan_status").isNotNull() & (F.col("loan_status") != "CLOSED"))


def loan_utilisation(outstanding: Column, amount: Column) -> Column:
    """Outstanding share of the amount; 0 for a loan without a positive amount."""
    return F.when(amount > 0, outstanding / amount).otherwise(0)


def customer_account_rollup(stg_accounts: DataFrame) -> DataFrame:
    """Per owner: account counts, active balance and opening dates."""
    active = F.col("is_active")
    kind = F.col("account_type")
    return stg_accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_accounts"),
        count_where(active).alias("active_accounts"),
        count_where(kind == "CURRENT").alias("current_accounts"),
        count_where(kind == "SAVINGS").alias("savings_accounts"),
        count_where(kind == "CREDIT").alias("credit_accounts"),
        zero_if_null(F.sum(F.when(active, F.col("balance"))), MONEY_SUM).alias("total_balance"),
        F.max("opened_date").alias("most_recent_account_date"),
        F.min("opened_date").alias("first_account_date"),
    )


def customer_credit_rollup(stg_loans: DataFrame) -> DataFrame:
    """Per borrower over open loans: product counts, debt, limit, utilisation."""
    status = F.col("loan_status")
    return (
        open_loans(stg_loans)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_credit_products"),
            count_where(status == "ACTIVE").alias("performing_loans"),
            count_where(status != "ACTIVE").alias("non_performing_loans"),
            F.sum("outstanding_balance").alias("total_debt"),
            F.sum("loan_amount").alias("total_credit_limit"),
            F.avg(loan_utilisation(F.col("outstanding_balance"), F.col("loan_amount")))
            .cast("double")
            .alias("avg_credit_utilization"),
            F.lit(0).alias("max_days_past_due"),
        )
    )


def account_owners(stg_accounts: DataFrame) -> DataFrame:
    """(account_id, customer_id, copies): how often each ownership row is stored.

    Joining per-account aggregates to this and scaling by ``copies`` gives the
    same sums and counts as joining every transaction to every stored account
    row, at the cost of one row per account.
    """
    return stg_accounts.groupBy("account_id", "customer_id").agg(F.count(F.lit(1)).alias("copies"))


def fact_rows_per_transaction(stg_accounts: DataFrame) -> DataFrame:
    """(account_id, fact_rows): how many fact rows a transaction of the account makes, one for a clean table."""
    context = F.struct("customer_id", "account_type")
    return stg_accounts.groupBy("account_id").agg(F.count_distinct(context).alias("fact_rows"))


def fact_owners(moves: DataFrame, stg_accounts: DataFrame) -> DataFrame:
    """:func:`account_owners` for measures of ``moves``, which are fact rows or staged transactions.

    Staged transactions carry no owner. They have not been joined to their
    accounts, so each counts once per fact row it would make there.
    """
    owners = account_owners(stg_accounts)
    if "customer_id" in moves.columns:
        return owners
    return owners.join(fact_rows_per_transaction(stg_accounts), "account_id").select(
        "account_id", "customer_id", (F.col("copies") * F.col("fact_rows")).alias("copies")
    )


def customer_txn_rollup_3m(stg_txns: DataFrame, stg_accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per owner over the trailing three months (no upper bound).

    Count, spending, income and the unweighted mean, over the owner's
    accounts, of each account's mean debit.
    """
    debit = F.col("transaction_direction") == "DEBIT"
    credit = F.col("transaction_direction") == "CREDIT"
    per_account = (
        stg_txns.where(on_or_after(stg_txns.columns, "transaction_timestamp", add_months(as_of, -3)))
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(debit, F.abs("amount")).otherwise(0)).alias("spend"),
            F.sum(F.when(credit, F.col("amount")).otherwise(0)).alias("income"),
            F.avg(F.when(debit, F.abs("amount"))).alias("mean_debit"),
        )
    )
    copies = F.col("copies")
    return (
        per_account.join(account_owners(stg_accounts), "account_id")
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("n") * copies).alias("total_transactions_3m"),
            F.sum(F.col("spend") * copies).cast(MONEY_SUM).alias("total_spending_3m"),
            F.sum(F.col("income") * copies).cast(MONEY_SUM).alias("total_income_3m"),
            F.avg("mean_debit").cast("double").alias("avg_transaction_amount"),
            F.lit(0).cast("bigint").alias("international_transactions_3m"),
        )
    )


def customer_segment(total_balance: Column) -> Column:
    return ladder(
        [
            (total_balance >= 100000, "PREMIUM"),
            (total_balance >= 50000, "AFFLUENT"),
            (total_balance >= 10000, "MASS_AFFLUENT"),
            (total_balance >= 1000, "MASS_MARKET"),
        ],
        "BASIC",
    )


def customer_generation(age: Column) -> Column:
    return ladder(
        [(age < 25, "GEN_Z"), (age < 40, "MILLENNIAL"), (age < 55, "GEN_X"), (age < 70, "BABY_BOOMER")],
        "SILENT_GENERATION",
    )


def activity_level(txns_3m: Column) -> Column:
    return ladder(
        [(txns_3m >= 50, "HIGH_ACTIVITY"), (txns_3m >= 20, "MEDIUM_ACTIVITY"), (txns_3m >= 5, "LOW_ACTIVITY")],
        "INACTIVE",
    )


def customer_risk_tier(non_performing: Column, days_past_due: Column, utilisation: Column, international: Column) -> Column:
    return ladder(
        [
            ((non_performing > 0) | (days_past_due > 30), "HIGH_RISK"),
            ((utilisation > 0.8) | (international > 10), "MEDIUM_RISK"),
        ],
        "LOW_RISK",
    )


DIM_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "date_of_birth",
    "age",
    "address_line_1",
    "address_line_2",
    "city",
    "postal_code",
    "country",
    "customer_since",
    "tenure_years",
    "customer_status",
    "risk_rating",
    "total_accounts",
    "active_accounts",
    "current_accounts",
    "savings_accounts",
    "credit_accounts",
    "total_balance",
    "most_recent_account_date",
    "first_account_date",
    "total_credit_products",
    "performing_loans",
    "non_performing_loans",
    "total_debt",
    "total_credit_limit",
    "avg_credit_utilization",
    "max_days_past_due",
    "total_transactions_3m",
    "total_spending_3m",
    "total_income_3m",
    "avg_transaction_amount",
    "international_transactions_3m",
    "customer_segment",
    "generation",
    "activity_level",
    "risk_tier",
    "created_at",
    "updated_at",
    "refreshed_at",
)

_ZERO_MEASURES = {
    "total_accounts": "bigint",
    "active_accounts": "bigint",
    "current_accounts": "bigint",
    "savings_accounts": "bigint",
    "credit_accounts": "bigint",
    "total_balance": MONEY_SUM,
    "total_credit_products": "bigint",
    "performing_loans": "bigint",
    "non_performing_loans": "bigint",
    "total_debt": MONEY_SUM,
    "total_credit_limit": MONEY_SUM,
    "avg_credit_utilization": "double",
    "max_days_past_due": "int",
    "total_transactions_3m": "bigint",
    "total_spending_3m": MONEY_SUM,
    "total_income_3m": MONEY_SUM,
    "avg_transaction_amount": "double",
    "international_transactions_3m": "bigint",
}


def dim_customers(
    stg_customers: DataFrame,
    account_rollup: DataFrame,
    credit_rollup: DataFrame,
    txn_rollup: DataFrame,
    run_ts: dt.datetime | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """One row per staged customer row with rollups, labels and audit time.

    Missing or NULL measures become 0; the two account dates stay NULL.
    """
    joined = (
        stg_customers.join(account_rollup, "customer_id", "left")
        .join(credit_rollup, "customer_id", "left")
        .join(txn_rollup, "customer_id", "left")
    )
    measures = {name: zero_if_null(F.col(name), dtype).alias(name) for name, dtype in _ZERO_MEASURES.items()}
    filled = joined.select(
        *[measures.get(c, F.col(c)) for c in DIM_COLUMNS if c not in ("customer_segment", "generation", "activity_level", "risk_tier", "refreshed_at")]
    )
    refreshed = ts_literal(run_ts or default_run_ts(as_of))
    labelled = filled.select(
        "*",
        customer_segment(F.col("total_balance")).alias("customer_segment"),
        customer_generation(F.col("age")).alias("generation"),
        activity_level(F.col("total_transactions_3m")).alias("activity_level"),
        customer_risk_tier(
            F.col("non_performing_loans"),
            F.col("max_days_past_due"),
            F.col("avg_credit_utilization"),
            F.col("international_transactions_3m"),
        ).alias("risk_tier"),
        refreshed.alias("refreshed_at"),
    )
    return labelled.select(*DIM_COLUMNS)


def build_dim_customers(
    stg_customers: DataFrame,
    stg_accounts: DataFrame,
    stg_loans: DataFrame,
    stg_txns: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """The dimension from the four staged inputs."""
    return dim_customers(
        stg_customers,
        customer_account_rollup(stg_accounts),
        customer_credit_rollup(stg_loans),
        customer_txn_rollup_3m(stg_txns, stg_accounts, as_of),
        run_ts=run_ts,
        as_of=as_of,
    )


def segment_balance_summary(dim: DataFrame) -> DataFrame:
    """Customers, active customers and active balance per value segment."""
    return dim.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        count_where(F.col("customer_status") == "ACTIVE").alias("active_customers"),
        F.sum("total_balance").alias("total_balance"),
    )


def dormant_accounts(stg_accounts: DataFrame, stg_txns: DataFrame, as_of: dt.date = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Active accounts with no transaction since ``as_of`` minus ``months`` (or none at all).

    The last transaction time is aggregated per account first (map-side
    combined, so a busy account costs one row per partition) and then joined
    to the distinct active accounts. Transactions after ``as_of`` do not count.
    """
    known = stg_txns.where(F.col("transaction_timestamp") < midnight(as_of + dt.timedelta(days=1)))
    last = known.groupBy("account_id").agg(F.max("transaction_timestamp").alias("last_transaction_at"))
    active = (
        stg_accounts.where(F.col("is_active"))
        .select("account_id", "customer_id", "account_type", "balance", "opened_date")
        .dropDuplicates()
    )
    since = midnight(add_months(as_of, -months))
    return (
        active.join(last, "account_id", "left")
        .where(F.col("last_transaction_at").isNull() | (F.col("last_transaction_at") < since))
        .select(
            "account_id",
            "customer_id",
            "account_type",
            "balance",
            "opened_date",
            "last_transaction_at",
            F.datediff(F.lit(as_of), F.col("last_transaction_at")).alias("days_since_last_transaction"),
        )
    )
