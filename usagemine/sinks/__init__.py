"""Writers for Parquet tables, CSV reports, TSV matrices and PMML rule models."""

from usagemine.sinks.files import (
    export_aggregate,
    export_matrix_tsv,
    export_parquet,
    export_rules_pmml,
    read_rules_pmml,
    read_text_lines,
    xml_escape,
)

__all__ = [
    "export_aggregate",
    "export_matrix_tsv",
    "export_parquet",
    "export_rules_pmml",
    "read_rules_pmml",
    "read_text_lines",
    "xml_escape",
]
