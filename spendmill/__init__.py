"""Spendmill: an ad-spend warehouse on Spark, from landed CSV exports to CAC and ROAS reports."""

from spendmill.operators.cleaning import CleaningRules
from spendmill.operators.kpis import (
    KpiReport,
    compare_report,
    kpi_report,
    single_report,
)
from spendmill.operators.loading import fact_table, load_files, load_folder
from spendmill.operators.reports import export_report
from spendmill.operators.uploads import ingest
from spendmill.session import build_session
from spendmill.sources.landing import LandingFolder
from spendmill.sources.stored_table import StoredTable

__all__ = [
    "CleaningRules",
    "KpiReport",
    "LandingFolder",
    "StoredTable",
    "build_session",
    "compare_report",
    "export_report",
    "fact_table",
    "ingest",
    "kpi_report",
    "load_files",
    "load_folder",
    "single_report",
]
