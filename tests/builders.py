"""Hand-built table sets for unit tests.

Rows are dicts; columns left out are NULL.  Every table not given is empty.
The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shelfmark.sources.schemas import SCHEMAS
from shelfmark.sources.tables import LibraryTables


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark, **rows: list[dict]) -> LibraryTables:
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return LibraryTables(spark, overrides=frames)


def ts(*parts: int) -> dt.datetime:
    return dt.datetime(*parts)


ORGS = [
    {"organization_id": 1, "organization_code_id": 1, "name": "Consortium"},
    {"organization_id": 2, "organization_code_id": 2, "name": "North Library", "parent_organization_id": 1},
    {"organization_id": 20, "organization_code_id": 3, "name": "Central", "display_name": "Central Branch",
     "abbreviation": "CEN", "parent_organization_id": 2},
    {"organization_id": 21, "organization_code_id": 3, "name": "East", "display_name": "East Branch",
     "abbreviation": "EST", "parent_organization_id": 2},
]
