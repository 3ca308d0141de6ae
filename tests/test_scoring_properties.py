"""Property tests: Spark's decisions equal a plain-Python model of the scoring rules."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from swipecheck.operators import history as hist
from swipecheck.operators import pointintime, profiles, scoring
from tests.test_scoring_cases import history_df, requests_df

USERS = ["1", "2", " 2", "02"]
CATEGORIES = ["Dining", "dining", "Rent", "Travel", "Dining "]
VENDORS = ["A", "B", "C", "D", "E", "a"]
amounts = st.decimals(min_value=Decimal("-50"), max_value=Decimal("300"), places=2).map(str)

history_rows = st.lists(
    st.tuples(st.sampled_from(USERS), st.sampled_from(CATEGORIES), st.sampled_from(VENDORS), amounts),
    max_size=40,
)
request_rows = st.lists(
    st.tuples(st.sampled_from(USERS), st.sampled_from(CATEGORIES), st.sampled_from(VENDORS), amounts),
    min_size=1,
    max_size=15,
)


def model(history: list[tuple], user: str, category: str, vendor: str, amount: str) -> float:
    """Score one request from the rules, with rows given in seq order."""
    rows = [r for r in history if r[0] == user]
    if not rows:
        return 0.0

    def ranking(idx: int) -> list[str]:
        counts: dict[str, int] = {}
        first: dict[str, int] = {}
        for i, r in enumerate(rows):
            counts[r[idx]] = counts.get(r[idx], 0) + 1
            first.setdefault(r[idx], i)
        return sorted(counts, key=lambda k: (-counts[k], first[k], k.encode()))

    cats, vends = ranking(1), ranking(2)
    n, s, a = len(rows), sum(Decimal(r[3]) for r in rows), Decimal(amount)
    pts = 0.0
    if category in cats:
        pts += 25 + 28 / 1.25 ** cats.index(category)
    if vendor in vends:
        pts += 15 + 17 / 1.1 ** vends.index(vendor)
    if (s > 0 and a * n < 2 * s) or (s < 0 and a * n > 2 * s):
        pts += 15
    return pts


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=history_rows, reqs=request_rows)
def test_decide_matches_model(spark, history, reqs):
    rows = [(i + 1, u, c, v, a) for i, (u, c, v, a) in enumerate(history)]
    prof = profiles.scoring_profiles_from_rows(hist.profile_rows(history_df(spark, rows)))
    cases = [(u, c, v, a, None, None) for u, c, v, a in reqs]
    got = {r["offset"]: r for r in scoring.decide(requests_df(spark, cases).repartition(3), prof).collect()}
    for i, (u, c, v, a) in enumerate(reqs):
        want = model(history, u, c, v, a)
        assert abs(got[i]["score"] - round(want, 6)) < 1e-6, (i, got[i], want)
        assert got[i]["approval_status"] == ("APPROVED" if want >= 65 else "REJECTED")
        assert 0 <= got[i]["score"] <= 100


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=history_rows)
def test_point_in_time_matches_model(spark, history):
    rows = [(i + 1, u, c, v, a) for i, (u, c, v, a) in enumerate(history)]
    for busy_rows in (5, pointintime.BUSY_USER_ROWS):
        decided = pointintime.decide_point_in_time(history_df(spark, rows), busy_rows=busy_rows)
        got = {r["seq"]: r["score"] for r in decided.collect()}
        for i, (u, c, v, a) in enumerate(history):
            assert abs(got[i + 1] - round(model(history[:i], u, c, v, a), 6)) < 1e-6, (i, history[: i + 1])
