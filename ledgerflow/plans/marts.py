"""Lazily composed models of one build: staging, core, finance, risk, engagement.

A :class:`MartBuilder` holds the raw tables and run parameters and exposes
every model as a lazy DataFrame, built once and shared, so a job that needs
the fact and the dimension plans each model a single time.

Given a :class:`TableStore`, the builder also *stores* the three models
that many others read (the staged feed, the dimension and the fact) the
first time they are used and serves the stored copies afterwards. A run
that builds many marts then computes each once instead of once per
consumer, and later plans start from files (pruned, and partition-pruned
for the fact). A single query is better served lazily: one plan, pruned
scans, nothing written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgerflow.config import RunParams
from ledgerflow.operators import behaviour, customer, engagement, fact, finance, risk, staging
from ledgerflow.sources.raw import RawSources
from ledgerflow.sources.store import TableStore


class MartBuilder:
    def __init__(self, raw: RawSources, params: RunParams | None = None, store: TableStore | None = None):
        self.raw = raw
        self.params = params or RunParams()
        self.store = store

    def _shared(self, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        return df if self.store is None else self.store.replace(name, df, partition_by)

    @property
    def as_of(self):
        return self.params.as_of

    @property
    def run_ts(self):
        return self.params.refreshed_at

    # -- staging -------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers, self.as_of, self.params.mask)

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.stg_accounts(self.raw.accounts, self.as_of)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return self._shared("stg_transactions", staging.stg_transactions(self.raw.transactions))

    @cached_property
    def stg_credit_loans(self) -> DataFrame:
        return staging.stg_credit_loans(self.raw.credit_loans, self.as_of)

    @cached_property
    def stg_fraud_alerts(self) -> DataFrame:
        return staging.stg_fraud_alerts(self.raw.fraud_alerts)

    @cached_property
    def stg_kyc_aml(self) -> DataFrame:
        return staging.stg_kyc_aml(self.raw.kyc_aml, self.as_of)

    # -- core ----------------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        dim = customer.build_dim_customers(
            self.stg_customers,
            self.stg_accounts,
            self.stg_credit_loans,
            self.stg_transactions,
            self.as_of,
            self.run_ts,
        )
        return self._shared("dim_customers", dim)

    @cached_property
    def fct_transactions(self) -> DataFrame:
        fct = fact.fct_transactions(
            self.stg_transactions,
            self.stg_accounts,
            self.dim_customers,
            self.as_of,
            self.run_ts,
            self.params.week_convention,
        )
        return self._shared("fct_transactions", fct, fact.FACT_PARTITIONS)

    @cached_property
    def account_moves(self) -> DataFrame:
        """Transactions for measures per account: the stored fact, else the staged feed, not yet joined to accounts."""
        if self.store is not None:
            return self.fct_transactions
        return fact.with_time_labels(self.stg_transactions, self.params.week_convention)

    def serve_fact(self, stored: DataFrame) -> None:
        """Build all later models from a stored fact."""
        self.fct_transactions = self.account_moves = stored

    # -- finance -------------------------------------------------------------
    @cached_property
    def financial_kpis(self) -> DataFrame:
        return finance.build_financial_kpis(
            self.stg_accounts, self.stg_credit_loans, self.fct_transactions, self.dim_customers, self.as_of, self.run_ts
        )

    @cached_property
    def loan_ageing(self) -> DataFrame:
        return finance.loan_ageing(self.stg_credit_loans, self.as_of, self.params.mask, self.params.week_convention)

    # -- risk ----------------------------------------------------------------
    @cached_property
    def loan_exposure(self) -> DataFrame:
        return risk.loan_exposure(self.stg_credit_loans)

    @cached_property
    def txn_risk_indicators(self) -> DataFrame:
        return behaviour.txn_risk_indicators(self.account_moves, self.stg_accounts, self.as_of)

    @cached_property
    def customer_risk_profile(self) -> DataFrame:
        return risk.customer_risk_profile(
            self.dim_customers, self.loan_exposure, self.txn_risk_indicators, self.as_of, self.run_ts
        )

    # -- engagement ----------------------------------------------------------
    @cached_property
    def customer_engagement(self) -> DataFrame:
        return engagement.customer_engagement(self.account_moves, self.stg_accounts, self.as_of)

    @cached_property
    def customer_analytics(self) -> DataFrame:
        return engagement.customer_analytics(self.dim_customers, self.customer_engagement, self.as_of, self.run_ts)
