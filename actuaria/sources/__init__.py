"""Reading, validating, describing and storing tables."""

from actuaria.sources.tables import (
    CLAIMS_RAW_SCHEMA,
    CLAIMS_SCHEMA,
    CROSSWALK_SCHEMA,
    SchemaMismatch,
    describe,
    read_table,
    require_columns,
)

__all__ = [
    "CLAIMS_RAW_SCHEMA",
    "CLAIMS_SCHEMA",
    "CROSSWALK_SCHEMA",
    "SchemaMismatch",
    "describe",
    "read_table",
    "require_columns",
]
