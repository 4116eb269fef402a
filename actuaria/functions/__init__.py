"""Column expressions: keys, draw priorities, calendar helpers and the cohort."""

from actuaria.functions.columns import (
    default_label,
    encode_part,
    priority,
    service_year,
    utc_date,
    year_start,
)
from actuaria.functions.cohort import cohort_filter, eligible

__all__ = [
    "cohort_filter",
    "default_label",
    "eligible",
    "encode_part",
    "priority",
    "service_year",
    "utc_date",
    "year_start",
]
