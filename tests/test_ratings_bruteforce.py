"""The ESG sync against a plain pandas loop over the same rules (a brute-force version of the job)."""

from __future__ import annotations

import json

import pandas as pd

from portrecon.plans import ratings
from portrecon.sources import read_table
from tests.compare import assert_same_rows, spark_rows

FIELDS = ["rating_date", "current_rating", "previous_rating", "rating_trend", "rating_analysis"]


def _parse(body):
    if body is None:
        return None
    try:
        obj = json.loads(body)
        issuers = obj["result"]["issuers"]
    except (ValueError, KeyError, TypeError):
        return None
    if not isinstance(issuers, list) or len(issuers) != 1:
        return None
    i = issuers[0]
    d = i.get("IVA_RATING_DATE")
    try:
        date = pd.Timestamp(d).date() if d else None
    except ValueError:
        date = None
    return [date, i.get("IVA_COMPANY_RATING"), i.get("IVA_PREVIOUS_RATING"), i.get("IVA_RATING_TREND"),
            i.get("IVA_RATING_ANALYSIS")]


def brute_force(resp: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    base = int(state.state_id.max())
    state = state[ratings.STATE_COLUMNS].copy()
    for b in sorted(resp.batch_id.unique()):
        rows = resp[resp.batch_id == b].sort_values("response_id")
        run_date = rows.requested_at.min().date()
        has_id = rows[["isin", "cusip", "sedol", "crosswalk_symbol"]].notna().any(axis=1)
        first = {}
        for r in rows[has_id].itertuples():
            parsed = _parse(r.body)
            if parsed is not None and r.symbol not in first:
                first[r.symbol] = (r, parsed)
        inserts, updates = [], []
        for sym, (r, parsed) in first.items():
            stored = state[state.symbol == sym].sort_values("state_id")
            if stored.empty:
                action = "insert"
            elif parsed[0] is None:
                action = "none"
            else:
                old = stored.iloc[0].rating_date
                action = "update" if pd.isna(old) or old < parsed[0] else "none"
            if action == "none" or r.report_file is None:
                continue
            if action == "insert":
                inserts.append([base + r.response_id, r.rms_ticker, sym, r.security_name, r.isin, r.cusip, r.sedol,
                                r.crosswalk_symbol, r.figi, *parsed, run_date, None])
            else:
                updates.append((sym, r.rms_ticker, parsed))
        for sym, rms, parsed in updates:
            hit = (state.symbol == sym) & ((rms is None) | (state.rms_ticker == rms))
            for c, v in zip(FIELDS, parsed):
                state.loc[hit, c] = v
            state.loc[hit, "updated_on"] = run_date
        if inserts:
            state = pd.concat([state, pd.DataFrame(inserts, columns=ratings.STATE_COLUMNS)], ignore_index=True)
    return state


def test_sync_matches_brute_force(spark, sf_dir, scratch):
    responses = read_table(spark, sf_dir, "rating_responses")
    state = read_table(spark, sf_dir, "rating_state")
    got = ratings.sync_ratings(spark, responses, state, scratch)
    resp_pd = responses.toPandas().astype(object).where(lambda d: d.notna(), None)
    resp_pd["requested_at"] = pd.to_datetime(resp_pd["requested_at"])
    state_pd = state.toPandas().astype(object).where(lambda d: d.notna(), None)
    want = brute_force(resp_pd, state_pd)
    want_rows = [tuple(None if (v is None or (isinstance(v, float) and pd.isna(v))) else v for v in row)
                 for row in want[ratings.STATE_COLUMNS].itertuples(index=False)]
    from tests.compare import _canon

    assert_same_rows(spark_rows(got, ratings.STATE_COLUMNS), [tuple(_canon(v) for v in r) for r in want_rows],
                     "sync")
