"""Sources: the typed Parquet tables and raw CSV text feeds."""

from epiflow.sources.lines import (
    parse_population_lines,
    parse_report_lines,
    population_line_fields,
    number_lines,
    read_report_file_lines,
    read_report_files,
    read_text_lines,
    rejected_report_lines,
    report_fields,
    stored_rejects,
    stored_rows,
    write_parsed_lines,
)
from epiflow.sources.tables import (
    case_reports,
    external_figures,
    population_lines,
    populations,
    range_requests,
    read_table,
    report_lines,
    table_path,
)

__all__ = [
    "case_reports",
    "external_figures",
    "parse_population_lines",
    "parse_report_lines",
    "population_line_fields",
    "population_lines",
    "populations",
    "range_requests",
    "number_lines",
    "read_report_file_lines",
    "read_report_files",
    "read_table",
    "read_text_lines",
    "rejected_report_lines",
    "report_fields",
    "report_lines",
    "table_path",
    "stored_rejects",
    "stored_rows",
    "write_parsed_lines",
]
