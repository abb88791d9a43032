"""DuckDB SQL equivalents of the streaming jobs' final results, after all input has been processed."""

from spendmill.plans.answering_sql import HOURLY_INTENT_COUNTS
from spendmill.plans.cleaning_sql import CLEAN_STAGED_ROWS
from spendmill.plans.loading_sql import LOAD_OUTCOMES
from spendmill.plans.reporting_sql import KPI_COMPARE_BY_ACCOUNT
from spendmill.plans.shared_sql import FIELDS, KPIS, MONTH, RANKED_FACTS, SUMS

STREAM_LOAD_LANDING = LOAD_OUTCOMES
STREAM_KPI_COMPARE = KPI_COMPARE_BY_ACCOUNT
STREAM_ROUTE_QUESTIONS = HOURLY_INTENT_COUNTS
STREAM_CLEAN_DISTINCT_ROWS = (
    f"SELECT DISTINCT {FIELDS} FROM ({CLEAN_STAGED_ROWS}) WHERE date IS NOT NULL"
)

STREAM_DAILY_KPIS = f"""
    SELECT date, platform, country, row_count, {KPIS} FROM (
        SELECT date, platform, country, count(*) AS row_count, {SUMS}
        FROM ads_spend WHERE date IS NOT NULL GROUP BY ALL)"""

STREAM_RESTATED_KPIS = f"""
    SELECT account, month, key_count, {KPIS} FROM (
        SELECT account, {MONTH} AS month, count(*) AS key_count, {SUMS}
        FROM {RANKED_FACTS} WHERE is_newest GROUP BY ALL)"""
