"""National sales extracts in their wide and long layouts.

Manufacturer sales arrive as wide extracts (one column per month or per
quarter) or as a long extract with money written as text. All become one
table of exact decimal sales per lower-cased product and ``YYYY Qn``
quarter. Month and quarter are read from the column headers by pattern.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapy_analytics.functions.calendar import alt_quarter_label, quarter_label, reorder_quarter_label
from therapy_analytics.functions.codes import normalize_name

MONTH_COLUMN = re.compile(r"^sales_usd_mnf_(\d{2})_(\d{4})$")
QUARTER_COLUMN = re.compile(r"USD_MNF_Q([1-4])_(\d{4})")
US_NAMES = ("US", "UNITED STATES")
MONEY = "decimal(20,2)"


def us_rows(df: DataFrame, country_col: str = "country") -> DataFrame:
    """Rows whose country, trimmed and upper-cased, is the United States."""
    return df.filter(F.upper(F.trim(F.col(country_col))).isin(*US_NAMES))


def unpivot_month_sales(wide: DataFrame, product_col: str = "product", country_col: str = "country") -> DataFrame:
    """One row per US input row and ``sales_usd_mnf_MM_YYYY`` column, NULL
    months included; unit columns are ignored."""
    months = [c for c in wide.columns if MONTH_COLUMN.match(c)]
    long = us_rows(wide, country_col).unpivot([product_col], months, "header", "value")
    return long.select(
        F.col(product_col).alias("product"),
        F.make_date(
            F.regexp_extract("header", MONTH_COLUMN.pattern, 2).cast("int"),
            F.regexp_extract("header", MONTH_COLUMN.pattern, 1).cast("int"),
            F.lit(1),
        ).alias("month"),
        F.col("value").cast(MONEY).alias("sales"),
    )


def consolidate_sales(*monthly: DataFrame) -> DataFrame:
    """Exact sales per lower-cased product and calendar quarter.

    Accepts any number of long ``(product, month, sales)`` frames; a
    product-quarter whose values are all NULL is left out.
    """
    rows = monthly[0]
    for other in monthly[1:]:
        rows = rows.unionByName(other)
    return (
        rows.filter(F.col("sales").isNotNull())
        .groupBy(normalize_name("product").alias("product"), quarter_label("month").alias("calendar_quarter"))
        .agg(F.sum("sales").cast("decimal(38,2)").alias("sales"))
    )


def consolidate_quarterly(*quarterly: DataFrame) -> DataFrame:
    """Exact sales per lower-cased product and quarter from long frames that
    already carry a ``YYYY Qn`` quarter."""
    rows = quarterly[0]
    for other in quarterly[1:]:
        rows = rows.unionByName(other)
    return (
        rows.filter(F.col("sales").isNotNull())
        .groupBy(normalize_name("product").alias("product"), F.col("calendar_quarter"))
        .agg(F.sum("sales").cast("decimal(38,2)").alias("sales"))
    )


def sales_history(early: DataFrame, quarterly: DataFrame, long: DataFrame) -> DataFrame:
    """US sales per product and quarter since 1998: the early monthly, the
    quarterly and the long extract added up."""
    return consolidate_quarterly(
        consolidate_sales(unpivot_month_sales(early)),
        unpivot_quarter_sales(quarterly, product_col="Product", country_col="Country"),
        clean_long_sales(long, quarter_col="Calendar_Quarter", money_col="USD_MNF"),
    )


def convert_quarter(wide: DataFrame) -> DataFrame:
    """Every month named by a ``sales_usd_mnf_MM_YYYY`` header of a wide
    extract, with its quarter in both styles."""
    headers = [c for c in wide.columns if MONTH_COLUMN.match(c)]
    named = wide.select(F.explode(F.array(*[F.lit(h) for h in headers])).alias("header")).distinct()
    months = named.select(
        F.make_date(
            F.regexp_extract("header", MONTH_COLUMN.pattern, 2).cast("int"),
            F.regexp_extract("header", MONTH_COLUMN.pattern, 1).cast("int"),
            F.lit(1),
        ).alias("month")
    ).distinct()
    return months.select(
        "month", quarter_label("month").alias("quarter_label"), alt_quarter_label("month").alias("alt_label")
    )


def unpivot_quarter_sales(
    wide: DataFrame, product_col: str = "product", country_col: str = "country", through: str = "2017 Q2"
) -> DataFrame:
    """Melt ``USD_MNF_Qn_YYYY`` columns of a wide quarterly extract into
    ``(product, calendar_quarter, sales)`` rows up to ``through``."""
    quarters = [c for c in wide.columns if QUARTER_COLUMN.search(c)]
    long = us_rows(wide, country_col).unpivot([product_col], quarters, "header", "value")
    label = F.concat(
        F.regexp_extract("header", QUARTER_COLUMN.pattern, 2), F.lit(" Q"), F.regexp_extract("header", QUARTER_COLUMN.pattern, 1)
    )
    return long.select(
        F.col(product_col).alias("product"), label.alias("calendar_quarter"), F.col("value").cast(MONEY).alias("sales")
    ).filter(F.col("calendar_quarter") <= through)


def parse_money(c):
    """Money text such as ``$1,234.50``, ``-12`` or ``(7.5)`` as an exact
    decimal; text that is not a number gives NULL."""
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    negative = s.startswith("(") & s.endswith(")")
    value = F.regexp_replace(s, r"[$,()\s]", "").try_cast(MONEY)
    return F.when(negative, -value).otherwise(value)


def clean_long_sales(
    long: DataFrame,
    country_col: str = "Country",
    product_col: str = "Product",
    quarter_col: str = "Calendar Quarter",
    money_col: str = "USD MNF",
) -> DataFrame:
    """Clean a long extract: US rows, header spaces to underscores, ``Qn YYYY``
    reordered to ``YYYY Qn`` and money text parsed exactly."""
    def u(name: str) -> str:
        return name.strip().replace(" ", "_")

    renamed = long.toDF(*[u(c) for c in long.columns])
    return us_rows(renamed, u(country_col)).select(
        F.col(u(product_col)).alias("product"),
        reorder_quarter_label(u(quarter_col)).alias("calendar_quarter"),
        parse_money(u(money_col)).alias("sales"),
    )


# Independent statements of the sales queries in DuckDB SQL over the raw
# tables, used by the tests.
_US_MONTHS = """
    SELECT product, header, value
    FROM (UNPIVOT (SELECT * FROM monthly_sales WHERE upper(trim(country)) IN ('US', 'UNITED STATES'))
          ON COLUMNS('^sales_usd_mnf_[0-9]{2}_[0-9]{4}$') INTO NAME header VALUE value)
"""

CONSOLIDATED_SALES_SQL = f"""
WITH u AS ({_US_MONTHS})
SELECT lower(trim(product)) AS product,
       substr(header, 18, 4) || ' Q' || CAST((CAST(substr(header, 15, 2) AS INTEGER) + 2) // 3 AS VARCHAR)
           AS calendar_quarter,
       CAST(sum(CAST(value AS DECIMAL(20, 2))) AS DECIMAL(38, 2)) AS sales
FROM u
WHERE value IS NOT NULL
GROUP BY 1, 2
"""

QUARTER_LABELS_SQL = """
WITH h AS (
    SELECT DISTINCT header
    FROM (SELECT * FROM monthly_sales
          UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^sales_usd_mnf_[0-9]{2}_[0-9]{4}$'))))
), m AS (
    SELECT CAST(substr(header, 18, 4) AS INTEGER) AS y, CAST(substr(header, 15, 2) AS INTEGER) AS mo FROM h
)
SELECT make_date(y, mo, 1) AS month,
       CAST(y AS VARCHAR) || ' Q' || CAST((mo + 2) // 3 AS VARCHAR) AS quarter_label,
       'Q' || CAST((mo + 2) // 3 AS VARCHAR) || ' ' || CAST(y AS VARCHAR) AS alt_label
FROM m
"""

US_MONTH_SALES_SQL = """
SELECT product,
       make_date(CAST(substr(header, 18, 4) AS INTEGER), CAST(substr(header, 15, 2) AS INTEGER), 1) AS month,
       CAST(value AS DECIMAL(20, 2)) AS sales
FROM (SELECT * FROM (SELECT * FROM monthly_sales WHERE upper(trim(country)) IN ('US', 'UNITED STATES'))
      UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^sales_usd_mnf_[0-9]{2}_[0-9]{4}$'))))
"""
