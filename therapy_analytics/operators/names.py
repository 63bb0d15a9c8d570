"""Product names that sales extracts and drug lists spell differently from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapy_analytics.functions.codes import normalize_name

#: Columns with product names, by table.
NAME_COLUMNS = {
    "monthly_sales": ["product"],
    "monthly_sales_early": ["product"],
    "quarterly_sales": ["Product"],
    "long_sales": ["Product"],
    "ndc_dictionary": ["level3", "level4"],
    "product_codes": ["product_name", "molecule_name"],
}
CATALOG_NAMES = ["analog_brand_name", "analog_molecule_name"]


def _names(table: DataFrame, columns: list[str]) -> DataFrame:
    names = table.select(F.explode(F.array(*[normalize_name(c) for c in columns])).alias("name"))
    return names.filter("name <> ''").distinct()


def drug_name_links(tables: dict[str, DataFrame], catalog: DataFrame, most_changed: float = 0.2) -> DataFrame:
    """Names in ``tables`` that are no catalog name, each with the nearest one.

    The distance is the number of characters to insert, delete or replace. It
    is ``likely`` a misspelling if no more than ``most_changed`` of the longer
    name differ. Each distinct name is compared with all catalog names, a curated
    list that Spark hands to every task as one value.
    """
    known = _names(catalog, CATALOG_NAMES)
    found = None
    for source, table in tables.items():
        rows = _names(table, NAME_COLUMNS[source]).withColumn("source", F.lit(source))
        found = rows if found is None else found.unionByName(rows)
    other = found.groupBy("name").agg(F.array_sort(F.collect_set("source")).alias("sources")).join(known, "name", "left_anti")
    compared = other.withColumn("known", known.agg(F.collect_list("name")).scalar())
    nearest = F.array_min(F.transform("known", lambda k: F.struct(F.levenshtein("name", k).alias("distance"), k.alias("name"))))
    longer = F.greatest(F.length("name"), F.length("nearest.name"))
    return compared.withColumn("nearest", nearest).select(
        "name", F.col("nearest.name").alias("nearest_name"), F.col("nearest.distance").alias("distance"),
        (F.col("nearest.distance") <= longer * most_changed + 1e-9).alias("likely"), "sources",
    )


_OTHER_NAMES_SQL = " UNION ".join(
    f"SELECT lower(trim({column})) AS name, '{table}' AS source FROM {table}" for table, columns in NAME_COLUMNS.items() for column in columns
)
# Independent statement in DuckDB SQL over the raw tables, used by the tests.
DRUG_NAME_LINKS_SQL = f"""
WITH known AS (
    SELECT lower(trim(analog_brand_name)) AS nearest FROM analog_catalog UNION SELECT lower(trim(analog_molecule_name)) FROM analog_catalog
), other AS (
    SELECT name, list_sort(list(source)) AS sources FROM ({_OTHER_NAMES_SQL})
    WHERE name <> '' AND name NOT IN (SELECT nearest FROM known WHERE nearest IS NOT NULL) GROUP BY name
)
SELECT name, nearest, levenshtein(name, nearest)::INTEGER AS distance,
       5 * distance <= greatest(length(name), length(nearest)) AS likely, sources
FROM other, known WHERE nearest <> ''
QUALIFY row_number() OVER (PARTITION BY name ORDER BY distance, nearest) = 1
"""
