"""Data-quality checks: each returns the violating rows as a DataFrame.

A :class:`DataTest` names a check and either builds its violations from a
mapping of table name to DataFrame or, if a row fails by itself, gives the
condition; all such tests of a table share one scan. :func:`run_tests` evaluates a whole suite in one
Spark job, stores every violating row (as JSON, tagged with its test) in a
test-failures table partitioned by test, and returns only the per-test
summary. NULL handling follows the usual conventions: unique and
relationship checks ignore NULL keys, value, range and expression checks let
NULL pass.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerflow.functions.text import strip_whitespace
from ledgerflow.sources.store import TableStore

Tables = Mapping[str, DataFrame]


# -- generic checks -------------------------------------------------------------
def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent value (exact match)."""
    parents = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(parents, F.col(column) == F.col("_parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    return df.where(not_accepted(column, values))


def not_accepted(column: str, values: Sequence[object]) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(*values)


def check_accepted_range(
    df: DataFrame, column: str, low: object | None = None, high: object | None = None, inclusive: bool = True
) -> DataFrame:
    return df.where(out_of_range(column, low, high, inclusive))


def out_of_range(column: str, low: object | None = None, high: object | None = None, inclusive: bool = True) -> Column:
    c = F.col(column)
    ok = F.lit(True)
    if low is not None:
        ok = ok & ((c >= low) if inclusive else (c > low))
    if high is not None:
        ok = ok & ((c <= high) if inclusive else (c < high))
    return c.isNotNull() & ~ok


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL passes)."""
    return df.where(is_false(predicate))


def is_false(predicate: Column) -> Column:
    return ~F.coalesce(predicate, F.lit(True))


# -- business rules --------------------------------------------------------------
def check_positive_balances(stg_accounts: DataFrame) -> DataFrame:
    """Active accounts holding a negative balance (no exemptions)."""
    return stg_accounts.where(F.col("is_active") & (F.col("balance") < 0)).select(
        "account_id", "customer_id", "account_type", "balance"
    )


def check_balance_reconciliation(stg_txns: DataFrame, stg_accounts: DataFrame, tolerance: Decimal | int = 100) -> DataFrame:
    """Accounts with positive balance more than ``tolerance`` away from their ledger.

    The ledger is summed per account before the join (map-side combined), so a
    hot account costs one row per partition.
    """
    ledger = stg_txns.groupBy("account_id").agg(F.sum("amount").alias("calculated_balance"))
    joined = stg_accounts.where(F.col("balance") > 0).select("account_id", "balance").join(ledger, "account_id")
    variance = (F.col("balance") - F.col("calculated_balance")).alias("variance")
    return joined.select("account_id", "balance", "calculated_balance", variance).where(
        F.abs(F.col("variance")) > F.lit(Decimal(tolerance))
    )


# -- suites ------------------------------------------------------------------------
@dataclass(frozen=True)
class DataTest:
    """One declared test: its name, target, kind and severity, and how to find violations.

    ``fails`` gives the condition on a row of ``table`` that violates a row-level
    test; other tests have ``build``, which returns their violations.
    """

    name: str
    table: str
    column: str | None
    kind: str
    build: Callable[[Tables], DataFrame] | None = None
    severity: str = "error"
    fails: Callable[[], Column] | None = None


def unique_test(table: str, column: str) -> DataTest:
    return DataTest(f"unique_{table}_{column}", table, column, "unique", lambda t: check_unique(t[table], column))


def not_null_test(table: str, column: str) -> DataTest:
    return DataTest(f"not_null_{table}_{column}", table, column, "not_null", fails=lambda: F.col(column).isNull())


def relationship_test(table: str, column: str, parent: str, field: str) -> DataTest:
    return DataTest(
        f"relationships_{table}_{column}",
        table,
        column,
        "relationships",
        lambda t: check_relationships(t[table], column, t[parent], field),
    )


def accepted_values_test(table: str, column: str, values: Sequence[object]) -> DataTest:
    return DataTest(
        f"accepted_values_{table}_{column}",
        table,
        column,
        "accepted_values",
        fails=lambda: not_accepted(column, values),
    )


def range_test(table: str, column: str, low=None, high=None, inclusive: bool = True) -> DataTest:
    return DataTest(
        f"accepted_range_{table}_{column}",
        table,
        column,
        "accepted_range",
        fails=lambda: out_of_range(column, low, high, inclusive),
    )


def expression_test(table: str, column: str, predicate: Callable[[], Column], severity: str = "error") -> DataTest:
    return DataTest(
        f"expression_{table}_{column}",
        table,
        column,
        "expression",
        severity=severity,
        fails=lambda: is_false(predicate()),
    )


# Keys, required columns and parents declared on the six raw sources.
SOURCE_UNIQUE = (
    ("customers", "customer_id"),
    ("customers", "email"),
    ("accounts", "account_id"),
    ("transactions", "transaction_id"),
    ("credit_loans", "loan_id"),
    ("fraud_alerts", "alert_id"),
    ("kyc_aml", "kyc_id"),
)
SOURCE_NOT_NULL = (
    ("customers", "customer_id"),
    ("customers", "customer_since"),
    ("accounts", "account_id"),
    ("accounts", "customer_id"),
    ("accounts", "balance"),
    ("accounts", "opened_date"),
    ("transactions", "transaction_id"),
    ("transactions", "account_id"),
    ("transactions", "transaction_date"),
    ("transactions", "amount"),
    ("credit_loans", "loan_id"),
    ("credit_loans", "customer_id"),
    ("credit_loans", "outstanding_balance"),
    ("fraud_alerts", "alert_id"),
    ("fraud_alerts", "customer_id"),
    ("kyc_aml", "kyc_id"),
    ("kyc_aml", "customer_id"),
)
SOURCE_RELATIONSHIPS = (
    ("accounts", "customer_id", "customers", "customer_id"),
    ("credit_loans", "customer_id", "customers", "customer_id"),
    ("kyc_aml", "customer_id", "customers", "customer_id"),
    ("transactions", "account_id", "accounts", "account_id"),
)

CUSTOMER_SEGMENTS = ("PREMIUM", "AFFLUENT", "MASS_AFFLUENT", "MASS_MARKET", "BASIC")
RISK_SCORE_TIERS = ("VERY_LOW", "LOW", "MEDIUM", "HIGH", "VERY_HIGH")


def source_tests() -> list[DataTest]:
    """The 28 tests declared on the raw sources."""
    return [
        *[unique_test(t, c) for t, c in SOURCE_UNIQUE],
        *[not_null_test(t, c) for t, c in SOURCE_NOT_NULL],
        *[relationship_test(*r) for r in SOURCE_RELATIONSHIPS],
    ]


def mart_tests() -> list[DataTest]:
    """The 21 tests declared on the marts; only the NPL-ratio check warns."""
    return [
        unique_test("dim_customers", "customer_id"),
        not_null_test("dim_customers", "customer_id"),
        unique_test("dim_customers", "email"),
        range_test("dim_customers", "total_balance", low=0),
        accepted_values_test("dim_customers", "customer_segment", CUSTOMER_SEGMENTS),
        unique_test("fct_transactions", "transaction_id"),
        not_null_test("fct_transactions", "transaction_id"),
        not_null_test("fct_transactions", "customer_id"),
        relationship_test("fct_transactions", "customer_id", "dim_customers", "customer_id"),
        not_null_test("fct_transactions", "transaction_timestamp"),
        expression_test(
            "fct_transactions",
            "transaction_timestamp",
            lambda: F.col("transaction_timestamp") >= F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"),
        ),
        not_null_test("fct_transactions", "amount"),
        expression_test(
            "financial_kpis", "npl_ratio", lambda: (F.col("npl_ratio") >= 0) & (F.col("npl_ratio") <= 1), "warn"
        ),
        expression_test("financial_kpis", "loan_to_deposit_ratio", lambda: F.col("loan_to_deposit_ratio") >= 0),
        unique_test("customer_risk_profile", "customer_id"),
        not_null_test("customer_risk_profile", "customer_id"),
        range_test("customer_risk_profile", "calculated_risk_score", 0, 100),
        accepted_values_test("customer_risk_profile", "calculated_risk_tier", RISK_SCORE_TIERS),
        unique_test("customer_analytics", "customer_id"),
        not_null_test("customer_analytics", "customer_id"),
        range_test("customer_analytics", "engagement_score", 0, 100),
    ]


def positive_balances_rule(severity: str = "error") -> DataTest:
    """Active accounts hold no negative balance."""
    build = lambda t: check_positive_balances(t["stg_accounts"])
    return DataTest("assert_positive_balances", "stg_accounts", "balance", "business_rule", build, severity)


def balance_reconciliation_rule(severity: str = "error") -> DataTest:
    """Balances agree with the account's transactions."""
    build = lambda t: check_balance_reconciliation(t["stg_transactions"], t["stg_accounts"])
    return DataTest("assert_balance_reconciliation", "stg_accounts", "balance", "business_rule", build, severity)


def business_rules() -> list[DataTest]:
    return [positive_balances_rule(), balance_reconciliation_rule()]


FAILURES_TABLE = "test_failures"
_CATALOGUE = StructType(
    [
        StructField("test_name", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), True),
        StructField("kind", StringType(), False),
        StructField("severity", StringType(), False),
    ]
)


def violation_rows(tests: Sequence[DataTest], tables: Tables) -> DataFrame:
    """All violations of a suite in one frame: (test_name, row as JSON)."""
    parts = [
        test.build(tables).select(F.lit(test.name).alias("test_name"), F.to_json(F.struct("*")).alias("row"))
        for test in tests
        if test.build
    ]
    by_table: dict[str, list[DataTest]] = {}
    for test in tests:
        if test.fails:
            by_table.setdefault(test.table, []).append(test)
    parts += [failing_rows(tables[table], row_tests) for table, row_tests in by_table.items()]
    return reduce(DataFrame.unionByName, parts)


def failing_rows(df: DataFrame, row_tests: Sequence[DataTest]) -> DataFrame:
    """Violations of all row-level tests of one table, from a single scan."""
    failed = F.array_compact(F.array(*[F.when(test.fails(), F.lit(test.name)) for test in row_tests]))
    some = reduce(Column.__or__, [test.fails() for test in row_tests])
    return df.where(some).select(F.explode(failed).alias("test_name"), F.to_json(F.struct(*df.columns)).alias("row"))


def summarise(spark: SparkSession, tests: Sequence[DataTest], failures: DataFrame) -> DataFrame:
    """Per test: failure count and pass / warn / error."""
    catalogue = spark.createDataFrame([(t.name, t.table, t.column, t.kind, t.severity) for t in tests], _CATALOGUE)
    counts = failures.groupBy("test_name").agg(F.count(F.lit(1)).cast(LongType()).alias("failures"))
    joined = catalogue.join(counts, "test_name", "left")
    n = F.coalesce(F.col("failures"), F.lit(0).cast("bigint"))
    return joined.select(
        "test_name",
        "table_name",
        "column_name",
        "kind",
        n.alias("failures"),
        F.when(n == 0, "pass").otherwise(F.col("severity")).alias("status"),
    )


def run_tests(spark: SparkSession, tests: Sequence[DataTest], tables: Tables, store: TableStore, area: str = FAILURES_TABLE) -> DataFrame:
    """Store every violating row under ``area`` and return the per-test summary."""
    stored = store.replace(area, violation_rows(tests, tables), ["test_name"])
    return summarise(spark, tests, stored)


# -- profiling reports -----------------------------------------------------------
# First column of each raw source: its declared key.
SOURCE_KEYS = {
    "customers": "customer_id",
    "accounts": "account_id",
    "transactions": "transaction_id",
    "credit_loans": "loan_id",
    "fraud_alerts": "alert_id",
    "kyc_aml": "kyc_id",
}


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values in more than one row, with row count and distinct full rows.

    Rows are first counted per distinct full row (map-side combined, so a
    mass of identical copies shrinks early), then per key.
    """
    copies = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
        )
    )


def duplicate_key_report(raw: Tables) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_keys(raw[t], t, k) for t, k in SOURCE_KEYS.items()])


def null_keys(df: DataFrame, table_name: str, columns: Sequence[str], row_id: str) -> DataFrame:
    """One row per (row, checked column) that is NULL, from a single scan."""
    failing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(F.col(row_id).cast("string").alias("row_id"), F.explode(failing).alias("column_name")).select(
        F.lit(table_name).alias("table_name"), "column_name", "row_id"
    )


def null_key_report(raw: Tables) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for table, column in SOURCE_NOT_NULL:
        by_table.setdefault(table, []).append(column)
    return reduce(
        DataFrame.unionByName,
        [null_keys(raw[t], t, cols, SOURCE_KEYS[t]) for t, cols in by_table.items()],
    )


def orphan_key_report(raw: Tables) -> DataFrame:
    """Child rows whose foreign key matches no parent row."""
    parts = []
    for child, column, parent, field in SOURCE_RELATIONSHIPS:
        orphans = check_relationships(raw[child], column, raw[parent], field)
        parts.append(
            orphans.select(
                F.lit(f"{child}.{column}").alias("relationship"),
                F.col(SOURCE_KEYS[child]).cast("string").alias("row_id"),
                F.col(column).cast("string").alias("missing_key"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_email_report(customers: DataFrame) -> DataFrame:
    """Addresses shared by two or more customers, ignoring case and outer white space."""
    normalised = (
        customers.where(F.col("email").isNotNull())
        .select(F.lower(strip_whitespace("email")).alias("email"), "customer_id")
        .distinct()
    )
    return (
        normalised.groupBy("email")
        .agg(F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("customers") >= 2)
    )


def repeated_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Ids delivered with differing content, and what the latest delivery changed."""
    distinct_rows = transactions.dropDuplicates()
    watched = F.struct("amount", "transaction_date", "merchant_category")
    grouped = (
        distinct_rows.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.min_by(watched, "created_at").alias("_first"),
            F.max_by(watched, "created_at").alias("_last"),
        )
        .where(F.col("deliveries") >= 2)
    )

    def changed(field: str) -> Column:
        return ~F.col(f"_first.{field}").eqNullSafe(F.col(f"_last.{field}"))

    return grouped.select(
        "transaction_id",
        "first_created_at",
        "last_created_at",
        "deliveries",
        changed("amount").alias("amount_changed"),
        changed("transaction_date").alias("date_changed"),
        changed("merchant_category").alias("category_changed"),
        (
            ~F.trunc("_first.transaction_date", "month").eqNullSafe(F.trunc("_last.transaction_date", "month"))
        ).alias("month_changed"),
    )


def late_arriving_transactions(transactions: DataFrame) -> DataFrame:
    """Rows loaded in a later calendar month than the month they happened in."""
    dated = transactions.where(F.col("transaction_date").isNotNull()).select(
        F.trunc("created_at", "month").alias("load_month"),
        F.trunc("transaction_date", "month").alias("event_month"),
        F.abs("amount").alias("_size"),
        F.datediff(F.to_date("created_at"), F.to_date("transaction_date")).alias("_delay"),
    )
    return (
        dated.where(F.col("event_month") < F.col("load_month"))
        .groupBy("load_month", "event_month")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.coalesce(F.sum("_size"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("late_amount"),
            F.max("_delay").alias("max_delay_days"),
        )
    )
