"""Launch-based historical allocation for quarters without claims.

Each catalog offering (brand and molecule in a market of tumor, indication,
line and segment) enters its market on its approval date and takes a target
share by its efficacy against earlier entrants, diluting the incumbents pro
rata. Shares move towards their targets month by month along a scaled uptake
curve, are weighted by the brand's incidence mix, summed to quarters,
normalised within the brand and multiplied by the brand's national sales.

Everything is expressed over all markets at once: launches are rows,
dilution is a running product over a market's launch dates, and the monthly
recurrence is a fold (``aggregate``) over each offering's month array, whose
length is bounded by the modelling window, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapy_analytics.functions.calendar import quarter_label
from therapy_analytics.functions.codes import normalize_name
from therapy_analytics.sources.reference import catalog_brands

MARKET = ["tumor_group", "indication", "line_of_therapy_approved", "patient_segment"]
OFFERING = ["analog_brand_name", "analog_molecule_name"] + MARKET

WINDOW_START = dt.date(1998, 1, 1)
WINDOW_END = dt.date(2015, 1, 1)

# Entry share, uptake curve and years to peak of a later entrant by its
# efficacy against earlier entrants; unknown labels count as "-".
EFFICACY = {
    "better": (0.40, 7, 2),
    "comparable": (0.25, 5, 3),
    "lower": (0.10, 4, 4),
    "-": (0.25, 5, 3),
}
# A market's first entrants: whole share (split equally), curve 1, one year.
FIRST_ENTRANT = (1.0, 1, 1)

# Spans (months) to which uptake curves are stretched: one per year to peak.
CURVE_SPANS = (12, 24, 36, 48)


def offerings(catalog: DataFrame) -> DataFrame:
    """Catalog rows keyed by offering: names and market trimmed and lower-cased."""
    return catalog.select(
        *[normalize_name(c).alias(c) for c in OFFERING],
        "approval_date",
        F.lower(F.trim("efficacy_vs_previous_entrant")).alias("efficacy"),
        F.initcap(F.trim("mono_doublet_triplet")).alias("size_class"),
    )


def market_incidence(incidence: DataFrame) -> DataFrame:
    """Incidence per market; agreeing rows collapse and conflicting non-null
    values give NULL with ``conflict`` set."""
    g = incidence.groupBy(*[normalize_name(c).alias(c) for c in MARKET]).agg(
        F.count_distinct("incidence").alias("values"), F.max("incidence").alias("incidence")
    )
    return g.select(
        *MARKET,
        F.when(F.col("values") == 1, F.col("incidence")).alias("incidence"),
        (F.col("values") > 1).alias("conflict"),
    )


def incidence_conflicts(incidence: DataFrame) -> DataFrame:
    """Markets whose incidence rows disagree."""
    return market_incidence(incidence).filter("conflict").select(*MARKET)


def attach_incidence(catalog: DataFrame, incidence: DataFrame) -> DataFrame:
    """One row per distinct offering with its market's incidence."""
    offers = offerings(catalog).select(*OFFERING).distinct()
    return offers.join(market_incidence(incidence).drop("conflict"), MARKET, "left").select(*OFFERING, "incidence")


def approvals(catalog: DataFrame) -> DataFrame:
    """Each offering's earliest non-null approval, with the efficacy label
    and size class of that earliest row."""
    o = offerings(catalog).filter(F.col("approval_date").isNotNull())
    first = F.min_by(F.struct("efficacy", "size_class"), F.struct("approval_date", "efficacy", "size_class"))
    return o.groupBy(*OFFERING).agg(F.min("approval_date").alias("approval_date"), first.alias("first")).select(
        *OFFERING, "approval_date", F.col("first.efficacy").alias("efficacy"), F.col("first.size_class").alias("size_class")
    )


def _efficacy_terms(label):
    share = curve = years = None
    for name, (s, c, y) in EFFICACY.items():
        cond = label == name
        share = F.when(cond, s) if share is None else share.when(cond, s)
        curve = F.when(cond, c) if curve is None else curve.when(cond, c)
        years = F.when(cond, y) if years is None else years.when(cond, y)
    d = EFFICACY["-"]
    return share.otherwise(d[0]), curve.otherwise(d[1]), years.otherwise(d[2])


def launch_events(catalog: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Entry share, curve and years to peak of offerings approved in the window.

    The earliest approvals in a market's window are its first entrants and
    split a whole share; later entrants take the terms of their efficacy.
    """
    a = approvals(catalog).filter(F.col("approval_date").between(F.lit(start), F.lit(end)))
    w = Window.partitionBy(*MARKET)
    first_date = F.min("approval_date").over(w)
    is_first = F.col("approval_date") == F.col("first_date")
    n_first = F.sum(is_first.cast("int")).over(w)
    share, curve, years = _efficacy_terms(F.col("efficacy"))
    return (
        a.withColumn("first_date", first_date)
        .withColumn("n_first", n_first)
        .select(
            *OFFERING, "approval_date",
            F.when(is_first, F.lit(FIRST_ENTRANT[0]) / F.col("n_first")).otherwise(share).cast("double").alias("entry_share"),
            F.when(is_first, F.lit(FIRST_ENTRANT[1])).otherwise(curve).cast("int").alias("curve_id"),
            F.when(is_first, F.lit(FIRST_ENTRANT[2])).otherwise(years).cast("int").alias("years_to_peak"),
            "size_class",
        )
    )


def incidence_weights(with_incidence: DataFrame, catalog: DataFrame) -> DataFrame:
    """At each approval date of a brand, each approved offering's part of the
    brand's incidence to date (NULL incidence counts as 0; NULL when the
    brand's total is 0). Approvals before the window count."""
    o = with_incidence.join(approvals(catalog).select(*OFFERING, "approval_date"), OFFERING)
    dates = o.select("analog_brand_name", F.col("approval_date").alias("as_of_date")).distinct()
    j = dates.join(o, "analog_brand_name").filter(F.col("approval_date") <= F.col("as_of_date"))
    inc = F.coalesce(F.col("incidence"), F.lit(0.0))
    total = F.sum(inc).over(Window.partitionBy("analog_brand_name", "as_of_date"))
    return j.select(
        "analog_brand_name", "as_of_date", "analog_molecule_name", *MARKET,
        F.try_divide(inc, F.nullif(total, F.lit(0.0))).alias("weight"),
    )


def share_ledger(
    events: DataFrame, weights: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END
) -> DataFrame:
    """Target share and weight of every offering after every launch in its
    market and every later approval of its brand in the window.

    One day's entrants dilute the market together: their summed share ``s``
    (scaled to 1 if above) multiplies every earlier offering by ``1 - s``.
    An offering's share after date ``d`` is its entry share times the product
    of ``1 - s`` over its market's later launch dates up to ``d``; the
    product is taken per offering, so a zero factor never divides.
    """
    day = events.groupBy(*MARKET, "approval_date").agg(F.sum("entry_share").alias("s"))
    entrants = events.join(day, MARKET + ["approval_date"]).withColumn(
        "a", F.when(F.col("s") > 1, F.col("entry_share") / F.col("s")).otherwise(F.col("entry_share"))
    )
    market_dates = day.select(*MARKET, F.col("approval_date").alias("d"), (1 - F.least("s", F.lit(1.0))).alias("f"))
    own = entrants.select(*OFFERING, F.col("approval_date").alias("entry"), "a", "curve_id", "years_to_peak")
    by_market = own.join(market_dates, MARKET).filter(F.col("d") >= F.col("entry")).select(
        *OFFERING, "d", F.when(F.col("d") == F.col("entry"), F.col("a")).otherwise(F.col("f")).alias("factor"),
        (F.col("d") == F.col("entry")).alias("always"),
    )
    brand_dates = (
        weights.filter(F.col("as_of_date").between(F.lit(start), F.lit(end)))
        .select("analog_brand_name", F.col("as_of_date").alias("d"))
        .distinct()
    )
    by_brand = own.join(brand_dates, "analog_brand_name").filter(F.col("d") > F.col("entry")).select(
        *OFFERING, "d", F.lit(1.0).alias("factor"), F.lit(True).alias("always")
    )
    per_date = by_market.unionByName(by_brand).groupBy(*OFFERING, "d").agg(
        F.product("factor").alias("factor"), F.bool_or("always").alias("always")
    )
    w = Window.partitionBy(*OFFERING).orderBy("d")
    shares = per_date.withColumn("share", F.product("factor").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # A launch elsewhere in the market leaves a share of 0 as it is: no row.
    shares = shares.withColumn("before", F.lag("share").over(w)).filter(F.col("always") | (F.col("share") != F.col("before")))
    # The weight in force is an as-of lookup: weight rows and share rows of an
    # offering are merged in date order and the last weight is carried on.
    weight_rows = weights.select(
        *OFFERING, F.col("as_of_date").alias("d"), F.lit(None).cast("double").alias("share"),
        F.col("weight").alias("w"), F.lit(0).alias("kind"),
    )
    share_rows = shares.select(*OFFERING, "d", "share", F.lit(None).cast("double").alias("w"), F.lit(1).alias("kind"))
    carried = Window.partitionBy(*OFFERING).orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    in_force = (
        weight_rows.unionByName(share_rows)
        .withColumn("weight", F.last(F.when(F.col("kind") == 0, F.struct("w")), ignorenulls=True).over(carried)["w"])
        .filter(F.col("kind") == 1)
    )
    return in_force.join(own.select(*OFFERING, "curve_id", "years_to_peak"), OFFERING).select(
        *OFFERING, F.col("d").alias("change_date"), "share", "weight", "curve_id", "years_to_peak"
    )


def month_index(d, base: dt.date):
    """Calendar months from ``base``'s month to ``d``'s month."""
    return (F.year(d) - base.year) * 12 + (F.month(d) - base.month)


def first_launch(ledger: DataFrame) -> dt.date | None:
    """Month start of the earliest ledger date: month 0 of the model."""
    d = ledger.agg(F.min("change_date")).first()[0]
    return None if d is None else d.replace(day=1)


def share_transitions(ledger: DataFrame, base: dt.date, through: dt.date = WINDOW_END) -> DataFrame:
    """Timing of each ledger row in months from ``base``.

    A row starts its move at its own month ``start_month`` and reaches its
    target at ``peak_month = start + 12 * years``. A row whose target equals
    the previous one keeps the timing of the last real change. When several
    rows fall in one month the last wins. A row governs the months after its
    own up to the next row's month (``valid_from``..``valid_to``); the last
    runs to the horizon ``through``. A row of the horizon's own month governs
    none, and both are NULL.
    """
    horizon = month_index(F.lit(through), base)
    m = month_index(F.col("change_date"), base)
    last_in_month = (
        ledger.withColumn("month_index", m)
        .groupBy(*OFFERING, "month_index")
        .agg(F.max_by(F.struct("change_date", "share", "weight", "curve_id", "years_to_peak"), "change_date").alias("r"))
        .select(*OFFERING, "month_index", "r.*")
    )
    w = Window.partitionBy(*OFFERING).orderBy("month_index")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    changed = F.lag("share").over(w).isNull() | (F.lag("share").over(w) != F.col("share"))
    t = last_in_month.withColumn("changed", changed)
    t = t.withColumn("start_month", F.last(F.when(F.col("changed"), F.col("month_index")), ignorenulls=True).over(upto))
    t = t.withColumn(
        "peak_month",
        F.last(F.when(F.col("changed"), F.col("month_index") + 12 * F.col("years_to_peak")), ignorenulls=True).over(upto),
    )
    t = t.withColumn(
        "curve_of_move", F.last(F.when(F.col("changed"), F.col("curve_id")), ignorenulls=True).over(upto)
    )
    upto_month = F.coalesce(F.lead("month_index").over(w), horizon)
    governs = F.col("month_index") < upto_month
    return t.select(
        *OFFERING, "change_date", "month_index", F.col("share").alias("target"), "weight",
        F.col("curve_of_move").alias("curve_id"), "start_month", "peak_month",
        F.when(governs, F.col("month_index") + 1).alias("valid_from"),
        F.when(governs, upto_month).alias("valid_to"),
    )


def resample_curves(curves: DataFrame, spans: tuple[int, ...] = CURVE_SPANS) -> DataFrame:
    """Each curve read by linear interpolation at ``N + 1`` evenly spaced
    positions and min-max scaled to 0-1; a flat curve gives NULL."""
    k = F.size("points")
    rows = (
        curves.filter(k >= 2)
        .select("curve_id", "points", F.explode(F.array(*[F.lit(n) for n in spans])).alias("span_months"))
        .select("curve_id", "points", "span_months", F.explode(F.sequence(F.lit(0), F.col("span_months"))).alias("step"))
    )
    pos = F.col("step") * (F.size("points") - 1) / F.col("span_months")
    i = F.floor(pos).cast("int")
    lo = F.element_at("points", i + 1)
    hi = F.element_at("points", F.least(i + 2, F.size("points")))
    v = rows.withColumn("v", lo + (pos - i) * (hi - lo))
    w = Window.partitionBy("curve_id", "span_months")
    lo_v, hi_v = F.min("v").over(w), F.max("v").over(w)
    return v.select(
        "curve_id", "span_months", "step",
        F.when(hi_v > lo_v, (F.col("v") - lo_v) / (hi_v - lo_v)).alias("u"),
    )


def fit_uptake_curves(sales: DataFrame, catalog: DataFrame, curves: DataFrame) -> DataFrame:
    """The reference curve nearest to each catalog brand's actual sales ramp.

    ``sales`` has one row per product and quarter. A ramp runs from the first
    quarter with sales to the greatest one, quarters without a row counting as
    0, and takes at least two steps. Ramp and curves are scaled to 0-1 and
    compared by the root mean squared difference over the ramp's quarters.
    """
    label = F.col("calendar_quarter")
    number = F.substring(label, 1, 4).cast("int") * 4 + F.substring(label, 7, 1).cast("int")
    brands = catalog_brands(catalog).select(F.col("brand").alias("product")).distinct()
    actual = sales.join(brands, "product", "left_semi").select("product", number.alias("q"), F.col("sales").cast("double").alias("sales"))
    ends = actual.groupBy("product").agg(
        F.min(F.when(F.col("sales") > 0, F.col("q"))).alias("first"),
        F.min(F.struct((-F.col("sales")).alias("sales"), "q")).alias("top"),
    ).select("product", "first", (F.col("top.q") - F.col("first")).alias("span_months")).filter("span_months >= 2")
    quarters = ends.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("span_months"))))
    ramp = quarters.withColumn("q", F.col("first") + F.col("step")).join(actual, ["product", "q"], "left")
    ramp = ramp.withColumn("sales", F.coalesce("sales", F.lit(0.0)))
    w = Window.partitionBy("product")
    low, high = F.min("sales").over(w), F.max("sales").over(w)
    ramp = ramp.select("product", "span_months", "step", ((F.col("sales") - low) / (high - low)).alias("share"))
    # As many lengths as there are quarters of sales at most.
    spans = tuple(row[0] for row in ends.select("span_months").distinct().collect())
    shapes = resample_curves(curves, spans or CURVE_SPANS).filter(F.col("u").isNotNull())
    fits = ramp.join(shapes, ["span_months", "step"]).groupBy("product", "span_months", "curve_id").agg(
        F.sqrt(F.avg(F.pow(F.col("share") - F.col("u"), 2))).alias("rmse")
    )
    # Curves of one shape differ by rounding alone; the smaller id then counts.
    best = F.min_by(F.struct("curve_id", "rmse"), F.struct(F.round("rmse", 12), "curve_id")).alias("best")
    return fits.groupBy("product", "span_months").agg(best).select(
        F.col("product").alias("analog"), "best.curve_id", F.col("span_months").alias("ramp_quarters"), "best.rmse"
    )


def monthly_shares(transitions: DataFrame, resampled: DataFrame, compat: bool = False) -> DataFrame:
    """Move each offering's share towards its target along its curve.

    Starting from 0 in the launch month, for each later month ``m`` governed
    by a row with target ``T``, move start ``s`` and peak ``e``:
    ``x[m] = x[m-1] + u[m - s] * (T - x[m-1])`` when ``s <= m <= e``, else
    ``x[m] = x[m-1]``. An offering launched in the last month has that month
    alone. A flat curve has no shape to move along and raises an error.
    ``compat`` gives the literal rule of older reports: a new row starts from
    the share one month before its own, and month 1 is always 0.

    The recurrence is folded over the offering's sorted
    months with ``aggregate``; the array is bounded by the window length.
    """
    governed = F.when(F.col("valid_from") <= F.col("valid_to"), F.sequence("valid_from", "valid_to"))
    months = transitions.select(
        *OFFERING, "month_index", "target", "weight", "curve_id", "start_month", "peak_month",
        F.explode_outer(governed).alias("m"),
    )
    flat = F.raise_error(F.format_string("uptake curve %d is flat", "curve_id")).cast("double")
    curve = resampled.select("curve_id", "span_months", "step", F.coalesce("u", flat).alias("u"))
    moving = F.col("m").between(F.col("start_month"), F.col("peak_month"))
    with_u = months.join(
        curve,
        (months["curve_id"] == curve["curve_id"])
        & ((months["peak_month"] - months["start_month"]) == curve["span_months"])
        & ((months["m"] - months["start_month"]) == curve["step"]),
        "left",
    ).select(
        *OFFERING, "m", "month_index", "target", "weight",
        F.when(moving, F.coalesce(F.col("u"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("u"),
    )
    series = with_u.groupBy(*OFFERING).agg(
        F.array_sort(F.collect_list(F.when(F.col("m").isNotNull(), F.struct("m", "target", "u", "weight", "month_index")))).alias("steps"),
        F.min("month_index").alias("launch_month"),
        F.min_by("weight", "month_index").alias("w0"),
    )
    step_type = "array<struct<m:int,x:double,weight:double>>"
    init = F.struct(
        F.lit(0.0).alias("x"),
        F.lit(0.0).alias("before"),
        F.array(F.struct(F.col("launch_month").cast("int").alias("m"), F.lit(0.0).alias("x"), F.col("w0").cast("double").alias("weight"))).cast(step_type).alias("xs"),
    )

    def step(acc, s):
        before = acc["x"]
        if compat:
            before = F.when(s["m"] == s["month_index"] + 1, acc["before"]).otherwise(before)
        x = before + s["u"] * (s["target"] - before)
        if compat:
            x = F.when(s["m"] == 1, 0.0).otherwise(x)
        row = F.struct(s["m"].cast("int").alias("m"), x.alias("x"), s["weight"].cast("double").alias("weight"))
        return F.struct(x.alias("x"), before.alias("before"), F.array_append(acc["xs"], row).alias("xs"))

    folded = F.aggregate("steps", init, step)
    return series.select(*OFFERING, F.explode(folded["xs"]).alias("p")).select(
        *OFFERING, F.col("p.m").alias("month_index"), F.col("p.x").alias("share"), F.col("p.weight").alias("weight")
    )


def weighted_timeline(monthly: DataFrame, base: dt.date) -> DataFrame:
    """Monthly share times the incidence weight of the ledger row in force,
    with calendar months restored from ``base``."""
    return monthly.select(
        *OFFERING,
        F.add_months(F.lit(base), F.col("month_index")).alias("month"),
        "share",
        "weight",
        (F.col("share") * F.coalesce(F.col("weight"), F.lit(0.0))).alias("weighted_share"),
    )


def quarterly_weights(timeline: DataFrame) -> DataFrame:
    """Weighted shares summed to quarters and normalised within the brand and
    quarter (NULL when the brand's quarter sums to 0)."""
    q = timeline.groupBy(*OFFERING, quarter_label("month").alias("calendar_quarter")).agg(
        F.sum("weighted_share").alias("q")
    )
    totals = q.groupBy("analog_brand_name", "calendar_quarter").agg(F.sum("q").alias("brand_total"))
    return q.join(totals, ["analog_brand_name", "calendar_quarter"]).select(
        *OFFERING, "calendar_quarter", F.try_divide(F.col("q"), F.nullif(F.col("brand_total"), F.lit(0.0))).alias("weight")
    )


def allocate_historical_sales(weights: DataFrame, sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Quarterly weight times the brand's national sales; NULL sales when the
    brand has none that quarter. The offering's size class is carried for
    the report."""
    national = sales.select(F.col("product").alias("analog_brand_name"), "calendar_quarter", F.col("sales").alias("national"))
    size = approvals(catalog).select(*OFFERING, "size_class")
    return (
        weights.join(national, ["analog_brand_name", "calendar_quarter"], "left")
        .join(size, OFFERING, "left")
        .select(
            *OFFERING, "calendar_quarter", "size_class", "weight",
            (F.col("weight") * F.col("national").cast("double")).alias("sales"),
        )
    )


def historical_split(
    catalog: DataFrame,
    incidence: DataFrame,
    curves: DataFrame,
    sales: DataFrame,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    compat: bool = False,
) -> DataFrame:
    """The whole launch model from catalog, incidence, curves and sales;
    ``compat`` as in ``monthly_shares``."""
    events = launch_events(catalog, start, end)
    weights = incidence_weights(attach_incidence(catalog, incidence), catalog)
    ledger = share_ledger(events, weights, start, end)
    base = first_launch(ledger) or start
    trans = share_transitions(ledger, base, end)
    monthly = monthly_shares(trans, resample_curves(curves), compat)
    timeline = weighted_timeline(monthly, base)
    return allocate_historical_sales(quarterly_weights(timeline), sales, catalog)


# Independent statements in DuckDB SQL over the raw tables, used by the tests.
OFFERING_INCIDENCE_SQL = """
WITH o AS (
    SELECT DISTINCT lower(trim(analog_brand_name)) AS analog_brand_name,
           lower(trim(analog_molecule_name)) AS analog_molecule_name,
           lower(trim(tumor_group)) AS tumor_group, lower(trim(indication)) AS indication,
           lower(trim(line_of_therapy_approved)) AS line_of_therapy_approved,
           lower(trim(patient_segment)) AS patient_segment
    FROM analog_catalog
), i AS (
    SELECT lower(trim(tumor_group)) AS tumor_group, lower(trim(indication)) AS indication,
           lower(trim(line_of_therapy_approved)) AS line_of_therapy_approved,
           lower(trim(patient_segment)) AS patient_segment,
           CASE WHEN count(DISTINCT incidence) = 1 THEN max(incidence) END AS incidence
    FROM incidence GROUP BY 1, 2, 3, 4
)
SELECT o.*, i.incidence FROM o
LEFT JOIN i USING (tumor_group, indication, line_of_therapy_approved, patient_segment)
"""

LAUNCH_EVENTS_SQL = """
WITH rows AS (
    SELECT lower(trim(analog_brand_name)) AS analog_brand_name,
           lower(trim(analog_molecule_name)) AS analog_molecule_name,
           lower(trim(tumor_group)) AS tumor_group, lower(trim(indication)) AS indication,
           lower(trim(line_of_therapy_approved)) AS line_of_therapy_approved,
           lower(trim(patient_segment)) AS patient_segment,
           approval_date, lower(trim(efficacy_vs_previous_entrant)) AS efficacy
    FROM analog_catalog WHERE approval_date IS NOT NULL
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY analog_brand_name, analog_molecule_name, tumor_group, indication,
                                                  line_of_therapy_approved, patient_segment
                                     ORDER BY approval_date, efficacy NULLS FIRST) AS rn
        FROM rows) WHERE rn = 1
), inwin AS (
    SELECT * FROM firsts WHERE approval_date BETWEEN DATE '1998-01-01' AND DATE '2015-01-01'
), firstday AS (
    SELECT tumor_group, indication, line_of_therapy_approved, patient_segment, min(approval_date) AS first_date
    FROM inwin GROUP BY 1, 2, 3, 4
), nfirst AS (
    SELECT f.*, (SELECT count(*) FROM inwin i
                 WHERE i.tumor_group = f.tumor_group AND i.indication = f.indication
                   AND i.line_of_therapy_approved = f.line_of_therapy_approved
                   AND i.patient_segment = f.patient_segment AND i.approval_date = f.first_date) AS n_first
    FROM firstday f
), w AS (
    SELECT * FROM inwin JOIN nfirst USING (tumor_group, indication, line_of_therapy_approved, patient_segment)
)
SELECT analog_brand_name, analog_molecule_name, tumor_group, indication, line_of_therapy_approved, patient_segment,
       approval_date,
       CAST(CASE WHEN approval_date = first_date THEN 1.0 / n_first
                 WHEN efficacy = 'better' THEN 0.40 WHEN efficacy = 'lower' THEN 0.10 ELSE 0.25 END AS DOUBLE)
           AS entry_share,
       CAST(CASE WHEN approval_date = first_date THEN 1
                 WHEN efficacy = 'better' THEN 7 WHEN efficacy = 'lower' THEN 4 ELSE 5 END AS INTEGER) AS curve_id,
       CAST(CASE WHEN approval_date = first_date THEN 1
                 WHEN efficacy = 'better' THEN 2 WHEN efficacy = 'lower' THEN 4 ELSE 3 END AS INTEGER)
           AS years_to_peak
FROM w
"""

_OFFERING_APPROVALS_SQL = """
    SELECT lower(trim(analog_brand_name)) AS analog_brand_name,
           lower(trim(analog_molecule_name)) AS analog_molecule_name,
           lower(trim(tumor_group)) AS tumor_group, lower(trim(indication)) AS indication,
           lower(trim(line_of_therapy_approved)) AS line_of_therapy_approved,
           lower(trim(patient_segment)) AS patient_segment, min(approval_date) AS approval_date
    FROM analog_catalog WHERE approval_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
"""

INCIDENCE_WEIGHTS_SQL = f"""
WITH inc AS ({OFFERING_INCIDENCE_SQL}),
o AS (SELECT a.*, coalesce(inc.incidence, 0.0) AS inc
      FROM ({_OFFERING_APPROVALS_SQL}) a
      JOIN inc USING (analog_brand_name, analog_molecule_name, tumor_group, indication, line_of_therapy_approved,
                      patient_segment)),
d AS (SELECT DISTINCT analog_brand_name, approval_date AS as_of_date FROM o)
SELECT d.analog_brand_name, d.as_of_date, o.analog_molecule_name, o.tumor_group, o.indication,
       o.line_of_therapy_approved, o.patient_segment,
       o.inc / nullif((SELECT sum(o2.inc) FROM o o2
                       WHERE o2.analog_brand_name = d.analog_brand_name AND o2.approval_date <= d.as_of_date), 0.0)
           AS weight
FROM d JOIN o ON o.analog_brand_name = d.analog_brand_name AND o.approval_date <= d.as_of_date
"""

SHARE_LEDGER_SQL = f"""
WITH ev AS ({LAUNCH_EVENTS_SQL}),
w AS ({INCIDENCE_WEIGHTS_SQL}),
day AS (SELECT tumor_group, indication, line_of_therapy_approved, patient_segment, approval_date AS d,
               sum(entry_share) AS s
        FROM ev GROUP BY 1, 2, 3, 4, 5),
own AS (
    SELECT ev.*, CASE WHEN day.s > 1 THEN ev.entry_share / day.s ELSE ev.entry_share END AS a
    FROM ev JOIN day ON ev.tumor_group = day.tumor_group AND ev.indication = day.indication
        AND ev.line_of_therapy_approved = day.line_of_therapy_approved
        AND ev.patient_segment = day.patient_segment AND ev.approval_date = day.d
),
dates AS (
    SELECT o.analog_brand_name, o.analog_molecule_name, o.tumor_group, o.indication, o.line_of_therapy_approved,
           o.patient_segment, day.d
    FROM own o JOIN day USING (tumor_group, indication, line_of_therapy_approved, patient_segment)
    WHERE day.d >= o.approval_date
    UNION
    SELECT o.analog_brand_name, o.analog_molecule_name, o.tumor_group, o.indication, o.line_of_therapy_approved,
           o.patient_segment, w.as_of_date
    FROM own o JOIN (SELECT DISTINCT analog_brand_name, as_of_date FROM w
                     WHERE as_of_date BETWEEN DATE '1998-01-01' AND DATE '2015-01-01') w USING (analog_brand_name)
    WHERE w.as_of_date > o.approval_date
)
SELECT x.analog_brand_name, x.analog_molecule_name, x.tumor_group, x.indication, x.line_of_therapy_approved,
       x.patient_segment, x.d AS change_date,
       o.a * coalesce((SELECT product(1 - least(day.s, 1.0)) FROM day
                       WHERE day.tumor_group = x.tumor_group AND day.indication = x.indication
                         AND day.line_of_therapy_approved = x.line_of_therapy_approved
                         AND day.patient_segment = x.patient_segment
                         AND day.d > o.approval_date AND day.d <= x.d), 1.0) AS share,
       (SELECT arg_max(w.weight, w.as_of_date) FROM w
        WHERE w.analog_brand_name = x.analog_brand_name AND w.analog_molecule_name = x.analog_molecule_name
          AND w.tumor_group = x.tumor_group AND w.indication = x.indication
          AND w.line_of_therapy_approved = x.line_of_therapy_approved AND w.patient_segment = x.patient_segment
          AND w.as_of_date <= x.d) AS weight,
       o.curve_id, o.years_to_peak
FROM dates x JOIN own o USING (analog_brand_name, analog_molecule_name, tumor_group, indication,
                               line_of_therapy_approved, patient_segment)
"""

RESAMPLED_CURVES_SQL = """
WITH steps AS (
    SELECT c.curve_id, c.points, len(c.points) AS k, s.n AS span_months, j AS step
    FROM uptake_curves c JOIN (VALUES (12), (24), (36), (48)) s(n) ON len(c.points) >= 2,
         range(0, s.n + 1) r(j)
), v AS (
    SELECT curve_id, span_months, step,
           step * (k - 1) / span_months AS pos, floor(step * (k - 1) / span_months) AS i, points, k
    FROM steps
), val AS (
    SELECT curve_id, span_months, step,
           points[CAST(i AS INTEGER) + 1]
             + (pos - i) * (points[least(CAST(i AS INTEGER) + 2, k)] - points[CAST(i AS INTEGER) + 1]) AS x
    FROM v
), mm AS (
    SELECT *, min(x) OVER w AS lo, max(x) OVER w AS hi FROM val WINDOW w AS (PARTITION BY curve_id, span_months)
)
SELECT curve_id, span_months, CAST(step AS INTEGER) AS step, CASE WHEN hi > lo THEN (x - lo) / (hi - lo) END AS u
FROM mm
"""

INCIDENCE_CONFLICTS_SQL = """
SELECT lower(trim(tumor_group)) AS tumor_group, lower(trim(indication)) AS indication,
       lower(trim(line_of_therapy_approved)) AS line_of_therapy_approved,
       lower(trim(patient_segment)) AS patient_segment
FROM incidence GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT incidence) > 1
"""
