"""The gated nightly refresh and the CSV loader."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from ledgerflow.sources.raw import load_csv
from ledgerflow.sources.schemas import ACCOUNT_EXTRACTS, ACCOUNTS, CUSTOMER_EXTRACTS
from tests.seed_data import ACCOUNT_ROWS, CUSTOMER_ROWS, TableSource


def with_extracts(spark, seeds):
    day = dt.date(2023, 12, 31)
    return TableSource(
        {
            **seeds,
            "customer_extracts": spark.createDataFrame([(day, *r) for r in CUSTOMER_ROWS], CUSTOMER_EXTRACTS),
            "account_extracts": spark.createDataFrame([(day, *r) for r in ACCOUNT_ROWS], ACCOUNT_EXTRACTS),
        }
    )


def test_csv_seed_loader(spark):
    folder = Path(tempfile.mkdtemp(prefix="ledgerflow-csv-"))
    # Made-up account rows; empty fields are NULL.
    (folder / "accounts.csv").write_text(
        "account_id,customer_id,account_number,account_type,account_status,balance,currency,opened_date,"
        "closed_date,interest_rate,overdraft_limit,created_at,updated_at\n"
        "seed-7,holder-3,00700070,SAVINGS,DORMANT,-13.07,SEK,2011-11-30,,0.0325,,2022-06-05 17:45:10,2023-03-09 08:00:59\n"
    )
    row = load_csv(spark, str(folder / "accounts.csv"), ACCOUNTS).first()
    assert row.account_number == "00700070" and row.closed_date is None and row.overdraft_limit is None
    assert str(row.balance) == "-13.07" and row.created_at == dt.datetime(2022, 6, 5, 17, 45, 10)


def test_catalog_sources_validate_and_select(spark, seeds):
    from ledgerflow.sources.raw import CatalogSources, SchemaMismatch

    seeds["accounts"].createOrReplaceTempView("accounts")
    seeds["customers"].drop("email").createOrReplaceTempView("customers")
    try:
        source = CatalogSources(spark)
        assert source.accounts.count() == 6
        with pytest.raises(SchemaMismatch, match="missing column email"):
            source.table("customers")
    finally:
        spark.catalog.dropTempView("accounts")
        spark.catalog.dropTempView("customers")
