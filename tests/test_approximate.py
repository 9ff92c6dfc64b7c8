"""Approximate reports stay within their stated error of exact brute-force answers."""

import math

import duckdb
import pandas as pd

from feedmart.plans import audience, quality


def test_income_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.state: r for r in audience.income_quantiles_by_state_approx(spark, sf001).collect()}
    feed = pd.read_parquet(f"{sf001}/consumer_feed.parquet")
    ptr = pd.read_parquet(f"{sf001}/pointer_log.parquet").sort_values("version_no").iloc[-1].content
    lines = [ln.strip(" ") for ln in ptr.replace("\r\n", "\n").replace("\r", "\n").split("\n")]
    current = [ln for ln in lines if ln][-1]
    cur = feed[feed.delivery_id == current]
    state = cur.INPUT_STATE_3038.str.strip(" ").str.upper()
    text = cur.miACS_19_001.str.strip()
    ok = text.str.fullmatch(r"[+-]?[0-9]+").astype("boolean").fillna(False).astype(bool)
    income = pd.to_numeric(text.where(ok), errors="coerce")
    income = income.where(income.abs() <= 2**31 - 1)
    frame = pd.DataFrame({"state": state, "income": income}).dropna()
    frame = frame[frame.state != ""]
    assert set(got) == set(frame.state)
    for s, g in frame.groupby("state"):
        values = sorted(g.income)
        n = len(values)
        assert got[s].with_income == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[s].p50), (0.9, got[s].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{s}: {v} is not an income of the state"
            assert min(abs(r - q * n) for r in ranks) <= tol + 1


def test_approx_distinct_accuracy(spark, sf001):
    got = {r.column_name: (r.non_null, r.approx_distinct) for r in quality.column_profile_approx(spark, sf001).collect()}
    con = duckdb.connect()
    exact = con.sql(
        f"""FROM (FROM read_parquet('{sf001}/consumer_feed.parquet')
                  UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (delivery_id)))))
            SELECT column_name, count(value) AS n, count(DISTINCT value) AS d GROUP BY 1"""
    ).fetchall()
    within = 0
    for name, n, d in exact:
        non_null, approx = got[name]
        assert non_null == n and approx <= n
        if d < 100:
            assert approx == d, name
        within += abs(approx - d) <= 0.05 * d
    assert within >= 0.95 * len(exact)
