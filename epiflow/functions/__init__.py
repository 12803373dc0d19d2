"""Column expressions used by the jobs: strict parsing, day arithmetic and name keys."""

from epiflow.functions.parsing import (
    comma_fields,
    day_number,
    evaluated_once,
    field,
    field_count,
    monday_on_or_before,
    quoted_csv_fields,
    strict_day,
    utc_day_number,
    whole_number,
)
from epiflow.functions.text import location_key

__all__ = [
    "comma_fields",
    "day_number",
    "evaluated_once",
    "field",
    "field_count",
    "location_key",
    "monday_on_or_before",
    "quoted_csv_fields",
    "strict_day",
    "utc_day_number",
    "whole_number",
]
