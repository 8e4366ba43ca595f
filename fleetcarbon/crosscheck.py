"""Reference SQL for validating Spark query results against DuckDB on a small extract.

Each query's SQL file is named after the query and stored in the `sql` directory next to its module. It can
reference the raw tables and the derived relations defined in `sql/trip_relations.sql`.
"""

import inspect
from pathlib import Path

from fleetcarbon.catalog import Query

TRIP_RELATIONS_SQL_PATH = Path(__file__).parent / "sql" / "trip_relations.sql"


def get_reference_sql(function: Query) -> str | None:
    """Return the SQL statement equivalent to a query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    if not path.exists():
        return None
    return f"{TRIP_RELATIONS_SQL_PATH.read_text('utf-8')}SELECT * FROM (\n{path.read_text('utf-8')})"
