"""Run the queries' companion SQL files in DuckDB."""

from pathlib import Path

import duckdb

import roadzones
from roadzones.catalog import discover_queries
from tests.support.builders import SCHEMAS

_QUERIES = discover_queries()
SQL_FILES = {
    f.stem: f
    for f in sorted(Path(roadzones.__file__).parent.rglob("*.sql"))
    if f.stem in _QUERIES
}


def run_sql_query(name, folder):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        result = connection.sql(
            SQL_FILES[name].read_text(encoding="utf-8")
        ).to_arrow_table()
    return result.to_pylist(maps_as_pydicts="strict")
