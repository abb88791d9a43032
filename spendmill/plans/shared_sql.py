"""Shared DuckDB SQL fragments. They favour a straightforward implementation of each rule over performance."""

DIMENSIONS = "platform, account, campaign, country, device"
KEY = f"date, {DIMENSIONS}"
FIELDS = f"{KEY}, spend, clicks, impressions, conversions"
CAMPAIGN = "platform, account, campaign"

EXACT_SPEND = "spend::DECIMAL(38, 6)"
SPEND = f"sum({EXACT_SPEND})::DOUBLE"
SPEND_IN_CENTS = f"round(sum({EXACT_SPEND}), 2)::DOUBLE"
SUMS = f"{SPEND} AS spend, sum(conversions)::BIGINT AS conversions"
MONTH = "date_trunc('month', date)::DATE"
TODAY = "DATE '2025-08-30'"
ANCHOR = f"(SELECT least(max(date), {TODAY}) FROM ads_spend)"
IN_LAST_30 = f"date BETWEEN {ANCHOR} - 29 AND {ANCHOR}"

WHITE_SPACE = r"[\t-\r \x{85}\p{Z}]"
NEWEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in (
        "load_date",
        "source_file_name",
        "spend",
        "conversions",
        "clicks",
        "impressions",
    )
)
RANKED_FACTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY {NEWEST_FIRST}) = 1 AS is_newest
    FROM ads_spend WHERE date IS NOT NULL)"""


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def utc_day(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def ratio(numerator: str, denominator: str) -> str:
    return f"(CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator})::DOUBLE END)"


def relative_change(current: str, previous: str) -> str:
    return f"({current} - {previous}) / nullif({previous}, 0)"


def cac(prefix: str = "") -> str:
    return ratio(f"{prefix}spend", f"{prefix}conversions")


def roas(prefix: str = "") -> str:
    return ratio(f"100 * {prefix}conversions", f"{prefix}spend")


def metric_value(prefix: str = "") -> str:
    """Build a CASE expression that returns the KPI named in the `metric` column."""
    return f"""(CASE metric
        WHEN 'spend' THEN {prefix}spend::DOUBLE WHEN 'conversions' THEN {prefix}conversions::DOUBLE
        WHEN 'revenue' THEN 100 * {prefix}conversions::DOUBLE WHEN 'CAC' THEN {cac(prefix)} ELSE {roas(prefix)} END)"""


def current_and_previous_sums(is_current: str, decimals: int = 6) -> str:
    """Build spend and conversion sums for rows matching `is_current`, and `previous_`-prefixed sums for the rest."""
    return ", ".join(
        f"""round(sum({EXACT_SPEND}) FILTER ({predicate}), {decimals})::DOUBLE AS {prefix}spend,
            (sum(conversions) FILTER ({predicate}))::BIGINT AS {prefix}conversions"""
        for prefix, predicate in (
            ("", is_current),
            ("previous_", f"NOT ({is_current})"),
        )
    )


def window_sums(group_by: str = "", decimals: int = 6, facts: str = "ads_spend") -> str:
    """Build a subquery returning `anchor_date` and per-group totals for the last 30 days and the prior 30 days."""
    anchor = f"(SELECT least(max(date), {TODAY}) FROM {facts})"
    return f"""(
        SELECT *, {anchor} AS anchor_date FROM (
            SELECT {current_and_previous_sums("age < 30", decimals)}, {group_by}
            FROM (SELECT *, {anchor} - date AS age FROM {facts}) WHERE age BETWEEN 0 AND 59 GROUP BY ALL))"""


KPIS = f"spend, conversions, 100 * conversions::DOUBLE AS revenue, {cac()} AS cac, {roas()} AS roas"
METRICS = "unnest(['spend', 'conversions', 'revenue', 'CAC', 'ROAS']) WITH ORDINALITY AS metrics(metric, place)"
COMPARISON = f"""metric, {metric_value()} AS current_value, {metric_value("previous_")} AS previous_value,
    {relative_change(metric_value(), metric_value("previous_"))} AS pct_change"""

CHANGE_TEXT = "format('{:+.2f}%', if(pct_change = 0, 0, pct_change * 100))"
MARKDOWN = f"""
    e'| metric | current_value | previous_value | pct_change |\\n| --- | --- | --- | --- |\\n' || string_agg(
        '| ' || metric || ' | ' || coalesce(format('{{:,.2f}}', current_value), 'nan')
        || ' | ' || coalesce(format('{{:,.2f}}', previous_value), 'nan')
        || ' | ' || coalesce({CHANGE_TEXT}, 'nan') || ' |', chr(10) ORDER BY place)"""
