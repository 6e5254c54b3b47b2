"""Linked customers, case files, dashboard, daily balances and revisions on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerflow.operators import cases, dashboard, finance, links, revisions
from ledgerflow.operators.staging import clean_transactions, stg_transactions
from ledgerflow.sources.schemas import TRANSACTIONS
from ledgerflow.sources.store import TableStore


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_linked_customers_equal_a_plain_union(spark):
    draw = random.Random(8)
    rows = [(f"C{k:03}", f"m{k}@x.org", f"0{k // 2}", "LONG") for k in range(60)]  # a chain: phones link pairs, e-mails the pairs
    rows = [(c, f"m{(int(c[1:]) + 1) // 2}@x.org", phone, name) for c, _, phone, name in rows]
    rows += [(f"D{k:03}", draw.choice([None, "", f"d{draw.randint(0, 40)}@x.org"]), draw.choice([None, "", f"1{draw.randint(0, 30)}"]), draw.choice([None, "", "A", "B"])) for k in range(90)]
    rows += rows[:5]
    root = {r[0]: r[0] for r in rows}

    def find(c: str) -> str:
        while root[c] != c:
            c = root[c]
        return c

    for a, mail_a, phone_a, name_a in rows:
        for b, mail_b, phone_b, name_b in rows:
            if (mail_a and mail_a == mail_b) or (phone_a and name_a and (phone_a, name_a) == (phone_b, name_b)):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    customers = spark.createDataFrame(rows, "customer_id string, email string, phone_number string, last_name string").repartition(3)
    found = {r.customer_id: (r.group_id, r.group_size) for r in links.linked_customers(customers, TableStore.for_run(spark, "links")).collect()}
    groups = {c: find(c) for c in root}
    assert found == {c: (g, list(groups.values()).count(g)) for c, g in groups.items()}
    assert found["C059"] == ("C000", 60)


def test_case_files(spark):
    alerts = spark.createDataFrame(
        [
            ("A1", "K1", "T3", "HIGH", at("2024-01-10 09:00"), False, "PENDING_REVIEW"),
            ("A2", "K1", None, "CRITICAL", at("2024-01-12 09:00"), False, "UNDER_INVESTIGATION"),
            ("A3", "K1", "T1", "HIGH", at("2024-01-09 00:00"), True, "FALSE_POSITIVE"),
            ("A4", "K2", "T9", None, None, False, "PENDING_REVIEW"),
            ("A5", "K2", "T3", "HIGH", at("2024-01-10 09:00"), False, "PENDING_REVIEW"),
        ],
        "alert_id string, customer_id string, transaction_id string, alert_severity string, alert_date timestamp_ntz, false_positive_flag boolean, investigation_outcome string",
    ).selectExpr("*", "'VELOCITY' alert_type")
    moves = [
        ("T1", "X", at("2024-01-09 08:00"), -5),  # exactly 24 hours before: outside
        ("T2", "X", at("2024-01-09 08:00:00.000001"), -7),
        ("T3", "X", at("2024-01-10 08:00"), -11),
        ("T4", "X", at("2024-01-10 08:00"), 13),  # at the same time: inside
        ("T5", "X", at("2024-01-10 08:00:01"), -17),
        ("T6", "Y", at("2024-01-10 07:00"), -19),
    ]
    rows = [(t, a, when, Decimal(v), "DEBIT" if v < 0 else "CREDIT", Decimal(abs(v))) for t, a, when, v in moves]
    staged = spark.createDataFrame(rows, "transaction_id string, account_id string, transaction_timestamp timestamp_ntz, amount decimal(18,2), transaction_direction string, absolute_amount decimal(18,2)")
    profile = spark.createDataFrame([("K1", "LOW"), ("K1", "LOW")], "customer_id string, calculated_risk_tier string")
    kyc = spark.createDataFrame([("K1", "LOW"), ("K1", "HIGH"), ("K1", "MEDIUM")], "customer_id string, overall_risk_tier string")
    found = cases.fraud_case_files(alerts, staged, profile, kyc).orderBy("priority").collect()
    assert [(r.alert_id, r.priority) for r in found] == [("A2", 1), ("A1", 2), ("A5", 3), ("A4", 4)]
    assert tuple(found[1])[6:] == (Decimal(-11), 3, Decimal(18), 1, 1, "LOW", "HIGH")
    assert tuple(found[0])[6:] == (None, None, None, 2, 1, "LOW", "HIGH")
    assert tuple(found[3])[6:] == (None, None, None, 0, 0, None, None)


def test_dashboard_totals_equal_their_parts(spark):
    draw = random.Random(1)
    people = [(f"K{k}", draw.choice(["ACTIVE", "CLOSED"]), draw.choice("ST"), draw.choice("XYZ"), Decimal(k)) for k in range(40)]
    dim = spark.createDataFrame(people + people[:9], "customer_id string, customer_status string, customer_segment string, generation string, total_balance decimal(28,2)")
    analytics = dim.selectExpr("customer_id", "int(total_balance) engagement_score", "if(total_balance > 30, 'DORMANT', 'GROWING') lifecycle_stage", "if(total_balance < 9, 'NO_IMMEDIATE_OPPORTUNITY', 'LOAN') cross_sell_opportunity")
    risk = dim.selectExpr("customer_id", "if(total_balance > 20, 'HIGH', 'LOW') calculated_risk_tier", "total_balance npl_exposure")
    rows = {(r.customer_segment, r.generation): r for r in dashboard.customer_dashboard(dim, analytics, risk).collect()}
    active = [p for p in people if p[1] == "ACTIVE"]
    for segment in ("S", "T", "ALL"):
        for generation in ("X", "Y", "Z", "ALL"):
            part = [int(p[4]) for p in active if segment in (p[2], "ALL") and generation in (p[3], "ALL")]
            wanted = (len(part), sum(part), sum(part) / len(part), sum(v > 20 for v in part), sum(part), sum(v > 30 for v in part), sum(v >= 9 for v in part))
            assert tuple(rows[segment, generation])[2:] == wanted
    assert len(rows) == 12


def test_revisions_equal_a_rebuild_for_each_month(spark):
    draw = random.Random(6)
    day = lambda k: dt.datetime(2023, 1, 1) + dt.timedelta(days=k)
    rows = [(f"T{draw.randint(0, 60)}", "X", draw.choice([None, "DEBIT"]), draw.choice([None, Decimal(draw.randint(-9, 9))]), day(draw.randint(0, 170)), day(draw.randint(0, 200))) for _ in range(160)]
    names = ("transaction_id", "account_id", "transaction_type", "amount", "transaction_date", "created_at")
    rows = list({(r[0], r[5]): r for r in rows}.values())
    table = spark.createDataFrame([tuple(dict(zip(names, r, strict=True)).get(c) for c in TRANSACTIONS.fieldNames()) for r in rows + rows[:20]], TRANSACTIONS)
    found = {(r.event_month, r.known_month): r for r in revisions.reported_flow_revisions(clean_transactions(table), table).collect()}
    last = max(r[5] for r in rows)
    wanted = {}
    for month in range(1, last.month + 1):
        known = stg_transactions(table.where(f"created_at < timestamp_ntz'2023-{month + 1:02}-01'")).collect()
        for event in range(1, month + 1):
            mine = [r for r in known if r.transaction_timestamp.month == event]
            if mine:
                flows = [sum(r.absolute_amount for r in mine if r.transaction_direction == d) for d in ("CREDIT", "DEBIT")]
                before = wanted.get((event, month - 1), (0, 0, 0))
                changes = [None, None] if month == event else [a - b for a, b in zip(flows, before[1:3], strict=True)]
                wanted[event, month] = (len(mine), *flows, *changes)
    assert {(e.month, k.month): tuple(r)[2:] for (e, k), r in found.items()} == wanted


def test_kpi_changes_need_the_month_before(spark):
    rows = [(dt.date(2023, m, 1), at("2024-02-01"), v, n) for m, v, n in ((1, 0.0, 4), (2, 3.0, None), (3, -1.5, 8), (5, 2.0, 9))]
    table = spark.createDataFrame(rows, "report_month date, refreshed_at timestamp_ntz, ratio double, count int")
    found = {(r.measure, r.report_month.month): tuple(r)[2:] for r in finance.kpi_changes(table).collect()}
    assert [found["ratio", m] for m in (1, 2, 3, 5)] == [(0.0, None, None, None), (3.0, 0.0, 3.0, None), (-1.5, 3.0, -4.5, -1.5), (2.0, None, None, None)]
    assert found["count", 3] == (8.0, None, None, None) and len(found) == 8
