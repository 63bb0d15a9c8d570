"""Patient journeys: common sequences of regimens, how well drugs are taken,
and regimens that the brand catalog lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapy_analytics.config import DEFAULT_DAYS_SUPPLY
from therapy_analytics.functions.arrays import join_drugs
from therapy_analytics.operators import regimens as R
from therapy_analytics.plans.storage import write_stage
from therapy_analytics.sources.reference import SUPPLY_DEFAULTS_SQL

#: Days of a patient's first year on a drug.
YEAR = 365


def patient_journeys(lines: DataFrame) -> DataFrame:
    """``(tumor_group, hvid, journey)``: one regimen per line of therapy in
    order, that of the line's earliest row."""
    per_line = lines.filter(F.col("line").isNotNull()).groupBy("tumor_group", "hvid", "line").agg(
        join_drugs(F.min_by("matched_regimen", "regimen_start")).alias("regimen")
    )
    ordered = F.array_sort(F.collect_list(F.struct("line", "regimen")))
    return per_line.groupBy("tumor_group", "hvid").agg(ordered["regimen"].alias("journey"))


def treatment_paths(lines: DataFrame, stage_dir: str, min_share: float = 0.01, min_patients: int = 2) -> DataFrame:
    """Ordered sequences of regimens that many patients go through.

    A path occurs in a journey if its regimens appear there in that order;
    others may lie between. Paths grow by one regimen a round (prefix growth):
    each patient keeps only the earliest place where a path ends, and only
    paths of enough patients grow on, since a longer path never has more.
    Rounds are staged under ``stage_dir``; there are no more than the longest
    journey has lines.
    """
    journeys = write_stage(patient_journeys(lines), f"{stage_dir}/journeys")
    least = F.greatest(F.lit(float(min_patients)), F.col("tumor_patients") * min_share - 1e-9)
    enough = journeys.groupBy("tumor_group").agg(F.count("*").alias("tumor_patients")).withColumn("least", least)
    ends = journeys.withColumns({"path": F.array().cast("array<string>"), "at": F.lit(0)})
    found, steps = None, 0
    while True:
        steps += 1
        # The first place after the path's end of each regimen still to come.
        rest = F.slice("journey", F.col("at") + 1, F.greatest(F.size("journey") - F.col("at"), F.lit(0)))
        following = F.transform(F.array_distinct(rest), lambda r: F.struct(r.alias("regimen"), (F.col("at") + F.array_position(rest, r)).cast("int").alias("next")))
        grown = ends.select("tumor_group", "hvid", "journey", "path", F.inline(following)).select(
            "tumor_group", "hvid", "journey", F.array_append("path", F.col("regimen")).alias("path"), F.col("next").alias("at")
        )
        grown = write_stage(grown, f"{stage_dir}/paths-{steps}")
        counted = grown.groupBy("tumor_group", "path").agg(F.count("*").alias("patients")).join(enough, "tumor_group")
        common = write_stage(counted.filter("patients >= least"), f"{stage_dir}/common-{steps}")
        rows = common.select(
            "tumor_group", "path", F.size("path").alias("steps"), "patients", (F.col("patients") / F.col("tumor_patients")).alias("share")
        )
        found = rows if found is None else found.unionByName(rows)
        if not common.take(1):
            return found
        ends = grown.join(common.select("tumor_group", "path"), ["tumor_group", "path"])


def drug_adherence(products: DataFrame, supply_defaults: DataFrame, adherent: float = 0.8) -> DataFrame:
    """How much of their first year on each pharmacy drug patients are supplied for.

    ``products`` are drug claims as named by ``map_products``. A year runs from
    a patient's earliest fill and counts only if the data cover it. A fill covers
    its days of supply from its date on, and a day counts once however many
    fills cover it. A patient's fills are walked in order with the latest end so
    far, so no row stands for a day.
    """
    fills = products.filter("source = 'RX' and hvid is not null and date_service is not null")
    last_date = fills.agg(F.max("date_service")).first()[0]
    defaults = supply_defaults.select("product", F.col("days_supply").alias("default_supply"))
    supply = F.coalesce("days_supply", "default_supply", F.lit(DEFAULT_DAYS_SUPPLY))
    fills = fills.join(defaults, "product", "left").withColumn("supply", supply).filter("supply > 0")
    key = ["tumor_group", "product", "hvid"]
    per_day = fills.groupBy(*key, "date_service").agg(F.date_add("date_service", F.max("supply")).alias("until"))
    in_order = Window.partitionBy(*key).orderBy("date_service")
    before = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.min("date_service").over(Window.partitionBy(*key))
    walked = per_day.withColumns({"first": first, "from": F.greatest("date_service", before)})
    days = F.greatest(F.date_diff(F.least("until", F.date_add("first", YEAR)), "from"), F.lit(0))
    years = walked.groupBy(*key, "first").agg((F.sum(days) / YEAR).alias("adherence"))
    complete = years.filter(F.date_add("first", YEAR - 1) <= F.lit(last_date))
    return complete.groupBy("tumor_group", "product").agg(
        F.count("*").alias("patients"), F.avg("adherence").alias("mean_adherence"), F.count_if(F.col("adherence") >= adherent).alias("adherent_patients")
    )


def catalog_gaps(matched: DataFrame, cat_regimens: DataFrame) -> DataFrame:
    """Regimens in use that match no catalog regimen, with the nearest one.

    Two regimens are as similar as the share of their drugs that they have in
    common. Only regimens with a common drug are paired, through their drugs. Of
    equally similar ones, the shorter counts, then the first by name.
    """
    totals = matched.groupBy("tumor_group").agg(F.sum("regimen_days").alias("all_days"))
    gaps = matched.filter(F.col("matched_regimen").isNull()).groupBy("tumor_group", "regimen").agg(
        F.count_distinct("hvid").alias("patients"), F.sum("regimen_days").cast("bigint").alias("regimen_days")
    )
    known = cat_regimens.select("tumor_group", F.col("regimen").alias("nearest")).distinct()
    by_drug = known.select("tumor_group", "nearest", F.explode("nearest").alias("drug"))
    pairs = gaps.select("tumor_group", "regimen", F.explode("regimen").alias("drug")).join(by_drug, ["tumor_group", "drug"])
    common = pairs.groupBy("tumor_group", "regimen", "nearest").agg(F.count("*").alias("n"))
    similarity = F.col("n") / (F.size("regimen") + F.size("nearest") - F.col("n"))
    order = F.struct(-similarity, F.size("nearest"), F.array_join("nearest", "-"))
    best = common.groupBy("tumor_group", "regimen").agg(F.min_by(F.struct("nearest", similarity.alias("similarity")), order).alias("best"))
    return gaps.join(totals, "tumor_group").join(best, ["tumor_group", "regimen"], "left").select(
        "tumor_group", "regimen", "patients", "regimen_days", (F.col("regimen_days") / F.col("all_days")).alias("days_share"),
        F.col("best.nearest").alias("nearest_regimen"), F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
    )


# Independent statements in DuckDB SQL over the raw tables, used by the tests.
TREATMENT_PATHS_SQL = f"""
WITH RECURSIVE per_line AS (
    SELECT tumor_group, hvid, line, array_to_string(arg_min(matched_regimen, regimen_start), '-') AS regimen
    FROM ({R.LINES_SQL}) WHERE line IS NOT NULL GROUP BY ALL
), parts AS (
    SELECT tumor_group, hvid, [regimen] AS path, line FROM per_line
    UNION
    SELECT p.tumor_group, p.hvid, list_append(p.path, l.regimen), l.line
    FROM parts p JOIN per_line l ON l.tumor_group = p.tumor_group AND l.hvid = p.hvid AND l.line > p.line
), n AS (SELECT tumor_group, count(DISTINCT hvid) AS n FROM per_line GROUP BY ALL)
SELECT tumor_group, path, len(path)::INTEGER AS steps, count(DISTINCT hvid) AS patients, count(DISTINCT hvid) / any_value(n) AS share
FROM parts JOIN n USING (tumor_group) GROUP BY tumor_group, path
HAVING patients >= 2 AND 100 * patients >= any_value(n)
"""

DRUG_ADHERENCE_SQL = f"""
WITH fills AS (
    SELECT p.*, coalesce(p.days_supply, d.days_supply, 30) AS supply
    FROM ({R.NAMED_PRODUCTS_SQL}) p LEFT JOIN ({SUPPLY_DEFAULTS_SQL}) d USING (product)
    WHERE source = 'RX' AND hvid IS NOT NULL AND date_service IS NOT NULL
), firsts AS (
    SELECT tumor_group, product, hvid, min(date_service) AS first FROM fills WHERE supply > 0 GROUP BY ALL
), days AS (
    SELECT DISTINCT tumor_group, product, hvid, date_service + unnest(range(supply))::INTEGER AS day FROM fills WHERE supply > 0
), years AS (
    SELECT tumor_group, product, hvid, count(*) / 365 AS adherence
    FROM days JOIN firsts USING (tumor_group, product, hvid)
    WHERE day < first + 365 AND first + 364 <= (SELECT max(date_service) FROM fills) GROUP BY ALL
)
SELECT tumor_group, product, count(*) AS patients, avg(adherence), count(*) FILTER (adherence >= 0.8) FROM years GROUP BY ALL
"""

CATALOG_GAPS_SQL = f"""
WITH m AS ({R.FALLBACK_MATCHES_SQL}),
keys AS (SELECT DISTINCT tumor_group, regimen AS nearest FROM ({R.CATALOG_REGIMENS_SQL})),
g AS (
    SELECT tumor_group, regimen, count(DISTINCT hvid) AS patients, sum(regimen_days)::BIGINT AS days
    FROM m WHERE matched_regimen IS NULL GROUP BY ALL
), near AS (
    SELECT tumor_group, regimen, nearest, len(list_intersect(regimen, nearest)) / len(list_distinct(regimen || nearest)) AS similarity
    FROM g JOIN keys USING (tumor_group) WHERE list_has_any(regimen, nearest)
    QUALIFY row_number() OVER (PARTITION BY tumor_group, regimen
                               ORDER BY similarity DESC, len(nearest), array_to_string(nearest, '-')) = 1
)
SELECT tumor_group, regimen, patients, days, days / (SELECT sum(regimen_days) FROM m WHERE m.tumor_group = g.tumor_group),
       nearest, coalesce(similarity, 0)
FROM g LEFT JOIN near USING (tumor_group, regimen)
"""
