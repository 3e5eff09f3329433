"""Cash postings and forecast: exact sums and roll-forward arithmetic."""

from decimal import Decimal

from factorylens.plans import cashplan, kpis
from factorylens.plans.model import Model


def test_postings_add_up_to_controls_and_sales(spark, small_dir):
    m = Model(spark, small_dir)
    posts = cashplan.build_cash_postings(m).collect()
    ctl = {r["quarter_seq"]: r for r in m.raw("cash_control").collect()}
    inflow, outflow = {}, {}
    for p in posts:
        assert p["transaction_date"].day == 18
        q = p["quarter_seq"]
        if p["flow_category"] == "receipts_above_control":
            assert p["signed_amount"] < 0
        elif p["signed_amount"] > 0:
            inflow[q] = inflow.get(q, Decimal(0)) + p["signed_amount"]
        else:
            outflow[q] = outflow.get(q, Decimal(0)) - p["signed_amount"]
    for q, r in ctl.items():
        other_in = sum(
            (p["signed_amount"] for p in posts if p["quarter_seq"] == q and p["flow_category"] in ("equity_injection", "receipts_above_control")), Decimal(0)
        )
        receipts = sum(
            (p["signed_amount"] for p in posts if p["quarter_seq"] == q and p["flow_category"] == "customer_receipts"), Decimal(0)
        )
        assert receipts + other_in == r["inflow"]
        assert outflow.get(q, Decimal(0)) == r["outflow"]
    ids = [p["cashflow_id"] for p in posts]
    assert len(ids) == len(set(ids)) and sorted(ids) == [f"CP{i:06d}" for i in range(1, len(ids) + 1)]
    monthly = {r["date_key"]: r["net_sales"] for r in kpis.sales_by_month(m).collect()}
    for p in posts:
        if p["flow_category"] == "customer_receipts":
            dk = p["transaction_date"].year * 100 + p["transaction_date"].month
            assert p["signed_amount"] == monthly[dk]


def test_forecast_rolls_forward_from_last_closing(spark, small_dir):
    m = Model(spark, small_dir)
    hist = kpis.quarterly_cash_flows(m).orderBy("quarter_seq").collect()
    fc = cashplan.quarterly_cash_forecast(m, horizon=4, window=4).orderBy("quarter_seq").collect()
    assert [r["quarter_seq"] for r in fc] == [21, 22, 23, 24]
    last = hist[-1]["closing_cash"]
    mean_out = sum(r["cash_outflow"] for r in hist[-4:]) / 4
    assert abs(fc[0]["cash_outflow"] - round(mean_out, 2)) <= Decimal("0.01")
    for i, r in enumerate(fc, start=1):
        assert abs(r["closing_cash"] - (last + r["net_cashflow"] * i)) <= Decimal("0.01") * (i + 1)
    assert all(r["cash_inflow"] - r["cash_outflow"] - r["net_cashflow"] in (Decimal("0.00"), Decimal("0.01"), Decimal("-0.01")) for r in fc)
