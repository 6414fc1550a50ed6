"""Readers with declared schemas, and writers for reports and tables of all versions."""

from carespark.sources.sinks import write_report, write_table
from carespark.sources.tables import (
    read_claims, read_enrollments, read_participant_records, read_payers,
    read_risk_model_nodes, read_table, read_trials, table_path,
)

__all__ = [
    "read_claims", "read_enrollments", "read_participant_records", "read_payers",
    "read_risk_model_nodes", "read_table", "read_trials", "table_path",
    "write_report", "write_table",
]
