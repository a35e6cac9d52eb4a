"""Ad hoc SQL over a warehouse's tables and views from any later session, without a server."""

import re
from dataclasses import replace

from pyspark.sql import DataFrame

from wardstar.plans.reports.views import refresh_kpi_views
from wardstar.sources.warehouse import Warehouse

# Aggregate each view's KPI by state and year, weighting view rows equally.
STATE_OVERVIEW = """
SELECT state, year, avg(rate) AS readmission_rate, avg(stay) AS length_of_stay,
       avg(cauti) AS cauti_index, sum(encounters) AS total_encounters, count(*) AS view_rows
FROM (
    SELECT state, year, avg_readmission_rate, NULL, NULL, NULL FROM vw_readmission_rate
    UNION ALL SELECT state, year, NULL, avg_length_of_stay, NULL, NULL FROM vw_avg_los
    UNION ALL SELECT state, year, NULL, NULL, avg_cauti_index, NULL FROM vw_cauti_index
    UNION ALL SELECT state, year, NULL, NULL, NULL, total_encounters FROM vw_encounter_volume
) AS figures(state, year, rate, stay, cauti, encounters)
GROUP BY state, year
"""


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a single query or SHOW, DESCRIBE or EXPLAIN statement in a new session.

    The star schema tables and four KPI views are first registered from the warehouse directory and
    can be referenced by qualified or unqualified name. Nothing is written to the directory.
    """
    session = warehouse.spark.newSession()
    refresh_kpi_views(replace(warehouse, spark=session))
    session.catalog.setCurrentDatabase(warehouse.facts.namespace.name)
    statement = statement.strip().removesuffix(";")
    if re.match(r"(show|desc|describe|explain)\b", statement, re.IGNORECASE):
        return session.sql(statement)
    # Only queries can be parenthesized, so write statements fail with a syntax error.
    return session.sql(f"(\n{statement}\n)")
