"""Queries against independent DuckDB statements over the same tables."""

import glob
import math
import os
from decimal import Decimal

import duckdb
import pytest

from therapy_analytics.operators import  cohort, names
from therapy_analytics.plans import queries as q
from therapy_analytics.sources import claims, sales
from tests.conftest import DATA_ROOT
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_ROOT, f))]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 2)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        for f in glob.glob(os.path.join(folder, "*.parquet")):
            con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


APPROX_EXACT_SQL = """
WITH b AS (SELECT max(pt_batch_id) AS b FROM rx_claims),
live AS (
    SELECT hvid, date_service, ndc_code, procedure_code FROM rx_claims
    WHERE pt_batch_id = (SELECT b FROM b) AND logical_delete_reason IS NULL
    UNION ALL
    SELECT hvid, date_service, ndc_code, procedure_code FROM mx_claims
    WHERE pt_batch_id = (SELECT b FROM b) AND logical_delete_reason IS NULL
),
brands AS (SELECT DISTINCT lower(trim(analog_brand_name)) AS brand FROM analog_catalog),
ndc AS (SELECT DISTINCT {ndc} AS k, lower(trim(product_name)) AS brand FROM product_codes
        WHERE upper(trim(code_system)) = 'NDC' AND lower(trim(product_name)) IN (SELECT brand FROM brands)),
proc AS (SELECT DISTINCT {icd} AS k, lower(trim(product_name)) AS brand FROM product_codes
         WHERE upper(trim(code_system)) = 'HCPCS' AND lower(trim(product_name)) IN (SELECT brand FROM brands)),
hits AS (
    SELECT ndc.brand, l.hvid, l.date_service FROM live l JOIN ndc ON {ndc_l} = ndc.k
    UNION ALL
    SELECT proc.brand, l.hvid, l.date_service FROM live l JOIN proc ON {icd_l} = proc.k
)
SELECT brand, CAST(year(date_service) AS VARCHAR) || ' Q' || CAST(quarter(date_service) AS VARCHAR),
       count(DISTINCT hvid)
FROM hits WHERE hvid IS NOT NULL AND date_service IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_patients_are_close(spark, folder):
    from therapy_analytics.functions.codes import icd_sql, ndc_sql

    path = os.path.join(DATA_ROOT, folder)
    sql = APPROX_EXACT_SQL.format(
        ndc=ndc_sql("code"), icd=icd_sql("code"), ndc_l=ndc_sql("l.ndc_code"), icd_l=icd_sql("l.procedure_code")
    )
    exact = {(b, qtr): n for b, qtr, n in _duck(path).execute(sql).fetchall()}
    approx = {(r.analog, r.calendar_quarter): r.patients for r in q.approx_patients_by_brand_quarter_query(spark, path).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)
