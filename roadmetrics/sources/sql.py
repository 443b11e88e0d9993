"""SQL measures over the warehouse.

Analysts who keep a measure as SQL text (common table expressions, derived
tables, year bounds as parameters) run it here against the same conformed
tables the DataFrame measures use. The query goes through Spark SQL, so it
gets the same optimizer: columns are pruned and year filters reach the
Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadmetrics.sources.warehouse import CONFORMED, Warehouse

TABLES = tuple(CONFORMED)


def run_sql(w: Warehouse, text: str, **params) -> DataFrame:
    """Runs SQL ``text`` over the warehouse and returns its result.

    The text names tables in braces by their conformed names - ``{crash}``,
    ``{person}``, ``{driver_population}``, ``{parish}``, ``{unit_cost}``,
    ``{dwi_arrest}`` - and refers to parameters as ``:name``. Parameters
    are bound as typed literals, never spliced into the text. Tables are
    attached for this query only, so concurrent queries on one session do
    not share view names."""
    used = {name: getattr(w, name) for name in TABLES if "{" + name + "}" in text}
    return w.parish.sparkSession.sql(text, args=params or None, **used)
