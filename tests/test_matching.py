"""Pairing similar patients: made-up patients, compared with plain versions of each rule."""

import datetime as dt
import random

import numpy as np

from therapy_analytics.operators import matching as M


def made_up_patients(spark, n=600):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        tumor = "lung" if i % 3 else "colon"
        claims = rng.randint(0, 12)
        rows.append((tumor, f"p{i}", rng.random() < 0.15 + 0.05 * claims, 2015 + rng.randint(0, 4), rng.randint(0, 90), claims, 3))
    rows += [("breast", "x", True, 2015, 1, 1, 1), ("breast", "y", True, 2016, 2, 2, 2)]
    return spark.createDataFrame(rows, "tumor_group string, hvid string, is_case boolean, " + ", ".join(f"{c} int" for c in M.COVARIATES))


def test_propensity_minimises_the_penalised_loss(spark):
    patients = M.standardized(made_up_patients(spark))
    weights = M.fit_propensity(patients)
    assert set(weights) == {"lung", "colon"}
    for tumor, w in weights.items():
        rows = patients.filter(patients.tumor_group == tumor).collect()
        x, y = np.array([r.x for r in rows]), np.array([r.is_case for r in rows], float)
        slope = x.T @ (1 / (1 + np.exp(-x @ w)) - y) + w * [0, 1, 1, 1, 1]
        assert np.abs(slope).max() < 1e-6 and w[4] == 0


def test_pairs_are_the_nearest_and_none_is_left(spark, scratch):
    patients = made_up_patients(spark)
    scored = M.standardized(patients)
    scored = M._with_log_odds(scored, M.fit_propensity(scored))
    pairs = [tuple(r)[:3] for r in M.pair_patients(scored, scratch + "/pairs").collect()]
    assert len({p for pair in pairs for p in pair[1:]}) == 2 * len(pairs) > 200
    for tumor in ("lung", "colon"):
        people = {r.hvid: r for r in scored.filter(scored.tumor_group == tumor).collect()}
        at = {h: r.log_odds for h, r in people.items()}
        limit = 0.2 * np.std(list(at.values()))
        own = {case: control for t, case, control in pairs if t == tumor}
        free = [h for h, r in people.items() if not r.is_case and h not in own.values()]
        for case in (h for h, r in people.items() if r.is_case):
            reach = abs(at[case] - at[own[case]]) if case in own else limit
            assert reach <= limit + 1e-12
            assert not any(abs(at[case] - at[h]) < reach - 1e-12 for h in free)
        assert all(people[c].is_case and not people[k].is_case for c, k in own.items())


def test_balance_and_propensity(spark, scratch):
    pairs = M.matched_controls(made_up_patients(spark), scratch + "/run").collect()
    assert all(0 < r.case_propensity < 1 and 0 < r.control_propensity < 1 for r in pairs)
    balance = {(r.tumor_group, r.covariate): r for r in spark.read.parquet(scratch + "/run/balance").collect()}
    assert len(balance) == 8
    claims = balance["lung", "earlier_claims"]
    assert abs(claims.difference_after) < 0.15 < claims.difference_before
    assert M.matched_controls(made_up_patients(spark).limit(0), scratch + "/none").count() == 0


def test_each_case_takes_the_nearest_free_control():
    rng = np.random.default_rng(2)
    cases, controls = rng.normal(size=60), np.sort(rng.normal(size=50))
    left, want = list(range(50)), []
    for i, x in enumerate(cases):
        best = min(left, key=lambda k: (abs(controls[k] - x), k), default=None)
        if best is not None and abs(controls[best] - x) <= 0.3:
            left.remove(best)
            want.append((i, best))
    assert list(M.nearest_free(cases, controls, 0.3)) == want


def test_only_what_came_before_the_start_counts(spark):
    day = dt.date(2020, 1, 1)
    at = lambda n: day + dt.timedelta(n)
    regimens = spark.createDataFrame(
        [("lung", "a", ["x", "y"], at(50)), ("lung", "a", ["x"], at(90)), ("lung", "b", ["x"], at(10))],
        "tumor_group string, hvid string, regimen array<string>, regimen_start date",
    )
    claims = spark.createDataFrame(
        [("lung", "a", "1", at(20), "c34.1"), ("lung", "a", "1", at(20), "C341"), ("lung", "a", "2", at(49), None), ("lung", "a", "3", at(50), "C50"), ("lung", "b", "4", None, "C34")],
        "tumor_group string, hvid string, claim_id string, date_service date, diagnosis_code string",
    )
    index = spark.createDataFrame([("a", at(20), "lung"), ("b", at(12), "lung")], "hvid string, index_date date, index_tumor string")
    found = sorted(map(tuple, M.therapy_starts(regimens, claims, index).collect()))
    assert found == [("lung", "a", True, 2020, 30, 2, 1), ("lung", "b", False, 2020, -2, 0, 0)]
