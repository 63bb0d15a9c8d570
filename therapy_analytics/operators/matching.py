"""Comparable patients: who starts on a drug combination, and who on one drug.

Each patient's chance of starting on a combination is estimated from what was
known before the start. Patients of both kinds with a similar chance are paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapy_analytics.functions.codes import normalize_icd
from therapy_analytics.plans.storage import write_stage

COVARIATES = ["start_year", "days_to_start", "earlier_claims", "earlier_diagnoses"]
PATIENT = ["tumor_group", "hvid"]
#: Log-odds of a pair differ by at most this many standard deviations.
CALIPER = 0.2
#: Parts of the caliper within which pairs are sought first, so that later groups are small.
RADII = (1 / 16, 1)
MOST_STEPS = 60


def therapy_starts(regimens: DataFrame, claims: DataFrame, index: DataFrame) -> DataFrame:
    """One row per patient with a regimen and an index date: ``is_case`` (the
    first regimen has two or more drugs) and :data:`COVARIATES`.

    ``claims`` are those of the index tumor; only rows dated before the start
    count. Days may be negative if treatment began before the first diagnosis.
    """
    first = regimens.groupBy(*PATIENT).agg(F.min("regimen_start").alias("start"), F.min_by(F.size("regimen"), "regimen_start").alias("drugs"))
    starts = first.join(index.select("hvid", "index_date"), "hvid")
    dated = claims.select(*PATIENT, "claim_id", "date_service", normalize_icd("diagnosis_code").alias("code"))
    before = dated.join(starts.select(*PATIENT, "start"), PATIENT).filter("date_service < start")
    # Two plain counts of distinct values, so that a patient with very many claims is combined before the shuffle.
    claims_seen = before.select(*PATIENT, "claim_id").distinct().groupBy(*PATIENT).agg(F.count("claim_id").alias("earlier_claims"))
    codes_seen = before.select(*PATIENT, "code").distinct().groupBy(*PATIENT).agg(F.count("code").alias("earlier_diagnoses"))
    joined = starts.join(claims_seen, PATIENT, "left").join(codes_seen, PATIENT, "left")
    return joined.select(
        *PATIENT, (F.col("drugs") >= 2).alias("is_case"), F.year("start").alias("start_year"), F.datediff("start", "index_date").alias("days_to_start"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("earlier_claims", "earlier_diagnoses")],
    )


def standardized(patients: DataFrame) -> DataFrame:
    """``x``: an array of 1 and each covariate in standard deviations from its
    tumor's mean; a constant covariate is 0. Tumors with only one kind of patient drop out."""
    stats = [f(name).alias(f"{kind}_{name}") for name in COVARIATES for kind, f in (("mean", F.avg), ("sd", F.stddev_pop))]
    groups = patients.groupBy("tumor_group").agg(*stats, F.count_if("is_case").alias("cases"), F.count("*").alias("patients"))
    scaled = [
        F.when(F.col(f"sd_{name}") > 1e-9, (F.col(name) - F.col(f"mean_{name}")) / F.col(f"sd_{name}")).otherwise(0.0) for name in COVARIATES
    ]
    both = groups.filter("cases > 0 and cases < patients")
    return patients.join(both, "tumor_group").select(*patients.columns, F.array(F.lit(1.0), *scaled).alias("x"))


def _with_log_odds(patients: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """``log_odds`` of each patient; weights has one short row per tumor."""
    rows = [(tumor, list(map(float, w))) for tumor, w in weights.items()]
    table = patients.sparkSession.createDataFrame(rows, "tumor_group string, weights array<double>")
    product = F.aggregate(F.zip_with("x", "weights", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return patients.join(table, "tumor_group").withColumn("log_odds", product).drop("weights")


def fit_propensity(patients: DataFrame) -> dict[str, np.ndarray]:
    """Weights of a logistic regression per tumor, the intercept first.

    They minimise the summed log loss plus half the squares of all weights but
    the intercept's. Newton steps: Spark adds up slopes and curvature over all
    patients, and only these few sums per tumor reach the driver. A step that
    raises the loss is halved.
    """
    n = len(COVARIATES) + 1
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    penalty = np.diag([0.0] + [1.0] * (n - 1))
    p, y, z = 1 / (1 + F.exp(-F.col("log_odds"))), F.col("is_case").cast("double"), F.col("log_odds")
    loss = F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
    sums = [F.sum(loss).alias("loss"), *[F.sum((y - p) * F.col("x")[i]).alias(f"g{i}") for i in range(n)]]
    sums += [F.sum(p * (1 - p) * F.col("x")[i] * F.col("x")[j]).alias(f"h{i}_{j}") for i, j in pairs]

    tumors = [row.tumor_group for row in patients.select("tumor_group").distinct().collect()]
    best = {t: (np.inf, np.zeros(n)) for t in tumors}
    step = {t: np.zeros(n) for t in tumors}
    active = set(tumors)
    for _ in range(MOST_STEPS):
        if not active:
            break
        tried = {t: best[t][1] + step[t] for t in active}
        for row in _with_log_odds(patients, tried).groupBy("tumor_group").agg(*sums).collect():
            t = row.tumor_group
            total = row.loss + tried[t] @ penalty @ tried[t] / 2
            if total > best[t][0] + 1e-9 * abs(total):
                step[t] = step[t] / 2
            else:
                best[t] = (total, tried[t])
                curve = penalty.copy()
                for i, j in pairs:
                    curve[i, j] = curve[j, i] = penalty[i, j] + row[f"h{i}_{j}"]
                slope = np.array([row[f"g{i}"] for i in range(n)]) - penalty @ tried[t]
                step[t] = np.linalg.solve(curve, slope)
            if np.abs(step[t]).max() < 1e-9:
                active.discard(t)
    return {t: weights for t, (_, weights) in best.items()}


def nearest_free(cases: np.ndarray, controls: np.ndarray, radius: float) -> Iterator[tuple[int, int]]:
    """Each case in turn takes the nearest control still free within the radius; controls are sorted."""
    low, high = np.arange(len(controls) + 1), np.arange(len(controls) + 1)  # next free place before and after

    def free(links: np.ndarray, at: int) -> int:
        end = at
        while links[end] != end:
            end = links[end]
        while links[at] != end:
            links[at], at = end, links[at]
        return int(end)

    for case, place in enumerate(np.searchsorted(controls, cases)):
        before, after = free(low, place), free(high, place)  # place i of low stands for control i - 1
        options = [(abs(controls[i] - cases[case]), i) for i in (before - 1, after) if 0 <= i < len(controls)]
        if options and min(options)[0] <= radius:
            taken = min(options)[1]
            low[taken + 1], high[taken] = taken, taken + 1
            yield case, taken


def _pair_group(people: pd.DataFrame) -> pd.DataFrame:
    people = people.sort_values(["log_odds", "hvid"])
    cases, controls = people[people.is_case], people[~people.is_case]
    found = list(nearest_free(cases.log_odds.to_numpy(), controls.log_odds.to_numpy(), people.radius.iloc[0])) if len(people) else []
    a, b = cases.iloc[[i for i, _ in found]], controls.iloc[[j for _, j in found]]
    return pd.DataFrame({
        "tumor_group": a.tumor_group.to_numpy(), "case_hvid": a.hvid.to_numpy(), "control_hvid": b.hvid.to_numpy(),
        "case_log_odds": a.log_odds.to_numpy(), "control_log_odds": b.log_odds.to_numpy(),
    })


def pair_patients(scored: DataFrame, stage_dir: str) -> DataFrame:
    """Pairs of a case and a control of one tumor with similar ``log_odds``.

    Each case takes the nearest control still free, and none that could still
    pair stay apart. Log-odds are cut into cells as wide as the search radius. A
    third of the cells have their turn at once: their cases look in their own cell
    and those beside it, which no other cell of that turn uses. Most pairs are
    found within a small radius; cells where only one kind of patient is left are
    not read again. So a task holds a short stretch of log-odds, not a tumor.
    """
    deviation = scored.groupBy("tumor_group").agg((CALIPER * F.stddev_pop("log_odds")).alias("caliper"))
    people = write_stage(scored.select(*PATIENT, "is_case", "log_odds").join(deviation, "tumor_group"), f"{stage_dir}/people")
    found = None
    for part in RADII:
        for turn in range(3):
            radius = F.col("caliper") * part
            cell = F.floor(F.col("log_odds") / F.greatest(radius * (1 + 1e-9), F.lit(1e-12)))
            beside = F.pmod(turn - F.col("cell") + 1, F.lit(3)) - 1
            free = people.withColumns({"radius": radius, "cell": cell}).withColumn("spot", F.col("cell") + beside)
            free = free.filter("not is_case or spot = cell")
            if found is not None:
                taken = found.select("tumor_group", F.explode(F.array("case_hvid", "control_hvid")).alias("hvid"))
                free = free.join(taken, PATIENT, "left_anti")
            mixed = free.groupBy("tumor_group", "spot").agg(F.bool_or("is_case").alias("a"), F.bool_and("is_case").alias("b")).filter("a and not b")
            groups = free.join(mixed.select("tumor_group", "spot"), ["tumor_group", "spot"]).groupBy("tumor_group", "spot")
            schema = "tumor_group string, case_hvid string, control_hvid string, case_log_odds double, control_log_odds double"
            pairs = write_stage(groups.applyInPandas(_pair_group, schema), f"{stage_dir}/pairs-{part:.4f}-{turn}")
            found = pairs if found is None else found.union(pairs)
    return found


def covariate_balance(patients: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mean of each covariate among cases and controls, and their difference in
    standard deviations of all the tumor's patients, before and after pairing."""
    paired = pairs.select("tumor_group", F.explode(F.array("case_hvid", "control_hvid")).alias("hvid"), F.lit(True).alias("paired"))
    rows = patients.join(paired, PATIENT, "left").select(
        "tumor_group", "is_case", "paired", F.inline(F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("value")) for c in COVARIATES]))
    )
    mean = lambda case, after: F.avg(F.when((F.col("is_case") == case) & (F.col("paired") if after else F.lit(True)), F.col("value")))
    means = rows.groupBy("tumor_group", "covariate").agg(
        F.stddev_pop("value").alias("sd"),
        *[mean(case, after).alias(f"{who}_{when}") for case, who in ((True, "cases"), (False, "controls")) for after, when in ((False, "before"), (True, "after"))],
    )
    gap = lambda when: F.when(F.col("sd") > 0, (F.col(f"cases_{when}") - F.col(f"controls_{when}")) / F.col("sd")).otherwise(0.0)
    return means.withColumns({"difference_before": gap("before"), "difference_after": gap("after")}).drop("sd")


def matched_controls(patients: DataFrame, stage_dir: str) -> DataFrame:
    """Pairs of :func:`therapy_starts` patients with their propensity.

    The balance of the covariates is written to ``balance`` under ``stage_dir``.
    A tumor with only cases or only controls has no pairs.
    """
    patients = write_stage(standardized(patients), f"{stage_dir}/patients")
    pairs = pair_patients(_with_log_odds(patients, fit_propensity(patients)), stage_dir)
    write_stage(covariate_balance(patients, pairs), f"{stage_dir}/balance")
    chance = lambda name: (1 / (1 + F.exp(-F.col(f"{name}_log_odds")))).alias(f"{name}_propensity")
    return pairs.select("tumor_group", "case_hvid", "control_hvid", chance("case"), chance("control"))
