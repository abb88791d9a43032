"""DuckDB SQL equivalents of the reporting jobs."""

from spendmill.plans.shared_sql import (
    ANCHOR,
    CAMPAIGN,
    CHANGE_TEXT,
    COMPARISON,
    DIMENSIONS,
    EXACT_SPEND,
    IN_LAST_30,
    KPIS,
    MARKDOWN,
    METRICS,
    MONTH,
    RANKED_FACTS,
    SPEND,
    SPEND_IN_CENTS,
    SUMS,
    TODAY,
    cac,
    relative_change,
    metric_value,
    ratio,
    roas,
    current_and_previous_sums,
    utc_day,
    window_sums,
)


def _build_comparison_query(group_by: str = "") -> str:
    return f"SELECT {group_by} {COMPARISON} FROM {window_sums(group_by)}, {METRICS} ORDER BY {group_by} place"


def _build_single_period_query(date_filter: str, group_by: str = "") -> str:
    return f"""
        SELECT {group_by} metric, {metric_value()} AS value
        FROM (SELECT {group_by} {SUMS} FROM ads_spend WHERE {date_filter} GROUP BY ALL), {METRICS} ORDER BY {group_by} place"""


def _format_number(value: str) -> str:
    return f"coalesce(if(abs({value}) < 1000, format('{{:,.4f}}', {value}), format('{{:,.2f}}', {value})), '')"


_JUNE = "date BETWEEN '2025-06-01' AND '2025-06-30'"
_JULY = "date BETWEEN '2025-07-01' AND '2025-07-30'"
_BOTH_PERIODS = f"""spend, conversions, {cac()} AS cac, {roas()} AS roas, previous_spend, previous_conversions,
    {cac("previous_")} AS previous_cac, {roas("previous_")} AS previous_roas,
    {relative_change("cac", "previous_cac")} AS cac_change, {relative_change("roas", "previous_roas")} AS roas_change"""

KPI_COMPARE = _build_comparison_query()
KPI_COMPARE_BY_PLATFORM = _build_comparison_query("platform,")
KPI_COMPARE_BY_ACCOUNT = _build_comparison_query("account,")
KPI_COMPARE_BY_CAMPAIGN = _build_comparison_query(f"{CAMPAIGN},")

KPI_COMPARE_NET = f"""
    WITH newest AS (SELECT * FROM {RANKED_FACTS} WHERE is_newest)
    SELECT {COMPARISON} FROM {window_sums(facts="newest")}, {METRICS} ORDER BY place"""

KPI_COMPARE_WINDOW_LENGTHS = f"""
    SELECT window_days, platform, {COMPARISON} FROM (
        SELECT window_days, platform, {current_and_previous_sums("age < window_days")}
        FROM (SELECT *, {ANCHOR} - date AS age, unnest([7, 14, 30, 90]) AS window_days FROM ads_spend)
        WHERE age >= 0 AND age < 2 * window_days GROUP BY ALL), {METRICS}"""

KPI_SINGLE = _build_single_period_query(_JUNE)
KPI_SINGLE_BY_PLATFORM = _build_single_period_query(_JUNE, "platform,")
KPI_SINGLE_BY_PLATFORM_COUNTRY = _build_single_period_query(_JUNE, "platform, country,")
KPI_SINGLE_ALL_DIMENSIONS = _build_single_period_query(_JULY, f"{DIMENSIONS},")
KPI_SINGLE_DEFAULT_WINDOW = f"""
    SELECT platform, metric, {metric_value()} AS value, {ANCHOR} - 29 AS start_date, {ANCHOR} AS end_date
    FROM (SELECT platform, {SUMS} FROM ads_spend WHERE {IN_LAST_30} GROUP BY ALL), {METRICS} ORDER BY platform, place"""

EXPORT_KPI_JSON = f"SELECT * REPLACE (round(value, 10) AS value) FROM ({_build_single_period_query(_JUNE, 'account, campaign,')})"
EXPORT_KPI_CSV = _build_single_period_query(_JULY, "campaign, country,")

ANCHOR_AND_WINDOWS = f"""
    SELECT today, max_date, least(today, max_date) AS anchor_date, anchor_date - 29 AS current_start,
        anchor_date - 59 AS previous_start, anchor_date - 30 AS previous_end
    FROM (SELECT unnest([DATE '2025-06-30', {TODAY}]) AS today, max(date) AS max_date FROM ads_spend)"""

COMPARE_WINDOW_ROWS = f"""
    SELECT if({IN_LAST_30}, 'last_30', 'prior_30') AS window_name, date, {DIMENSIONS}, {KPIS}, source_file_name
    FROM ads_spend WHERE date BETWEEN {ANCHOR} - 59 AND {ANCHOR}"""

WINDOW_PIVOT_BY_ACCOUNT = f"""
    SELECT account, spend AS spend_last_30, previous_spend AS spend_prior_30,
        conversions AS conv_last_30, previous_conversions AS conv_prior_30,
        100 * conversions::DOUBLE AS revenue_last_30, 100 * previous_conversions::DOUBLE AS revenue_prior_30,
        {cac()} AS cac_last_30, {cac("previous_")} AS cac_prior_30,
        {roas()} AS roas_last_30, {roas("previous_")} AS roas_prior_30
    FROM {window_sums("account")}"""

KPI_DAILY = f"SELECT date, {KPIS} FROM (SELECT date, {SUMS} FROM ads_spend WHERE date IS NOT NULL GROUP BY date)"

_GROUPING_SET_NAMES = ", ".join(
    f"if(grouping({name}) = 0, '{name}', NULL)" for name in DIMENSIONS.split(", ")
)
KPI_CUBE = f"""
    SELECT group_by, {DIMENSIONS}, {KPIS} FROM (
        SELECT concat_ws(',', {_GROUPING_SET_NAMES}) AS group_by, {DIMENSIONS}, {SUMS}
        FROM ads_spend WHERE {IN_LAST_30} GROUP BY CUBE ({DIMENSIONS}))"""

KPI_DISPLAY = f"""
    SELECT platform, country, metric, {_format_number("current_value")} AS current_text,
        {_format_number("previous_value")} AS previous_text, coalesce({CHANGE_TEXT}, '') AS change_text
    FROM (SELECT platform, country, {COMPARISON} FROM {window_sums("platform, country", 2)}, {METRICS})"""

KPI_MARKDOWN_REPORTS = f"""
    SELECT account, {MARKDOWN} AS report
    FROM (SELECT account, place, {COMPARISON} FROM {window_sums("account", 2)}, {METRICS}) GROUP BY account"""

KPI_COMPARE_BACKFILL = f"""
    SELECT account, anchor_date, {_BOTH_PERIODS} FROM (
        SELECT days.account, anchor_date, {current_and_previous_sums("date > anchor_date - 30")}
        FROM (SELECT DISTINCT account, date AS anchor_date FROM ads_spend WHERE date <= {TODAY}) days
        JOIN ads_spend ON ads_spend.account IS NOT DISTINCT FROM days.account
            AND date BETWEEN anchor_date - 59 AND anchor_date
        GROUP BY ALL)"""

KPI_MONTHLY_CHANGE = f"""
    WITH months AS (
        SELECT platform, country, {MONTH} AS month, {SUMS} FROM ads_spend WHERE date IS NOT NULL GROUP BY ALL)
    SELECT platform, country, month, {_BOTH_PERIODS} FROM (
        SELECT later.*, earlier.spend AS previous_spend, earlier.conversions AS previous_conversions
        FROM months later LEFT JOIN months earlier ON earlier.month + INTERVAL 1 MONTH = later.month
            AND earlier.platform IS NOT DISTINCT FROM later.platform
            AND earlier.country IS NOT DISTINCT FROM later.country)"""

KPI_AS_KNOWN_AT = f"""
    WITH facts AS (SELECT *, {utc_day("load_date")} AS load_day FROM ads_spend),
    mondays AS (SELECT unnest(generate_series(DATE '2025-01-06', {TODAY}, INTERVAL 7 DAY))::DATE AS report_date),
    anchors AS (
        SELECT report_date,
            least(report_date, (SELECT max(date) FROM facts WHERE load_day < report_date)) AS anchor_date
        FROM mondays),
    sums AS (
        SELECT report_date, anchor_date, {SUMS},
            (sum({EXACT_SPEND}) FILTER (load_day < report_date))::DOUBLE AS known_spend,
            sum(conversions) FILTER (load_day < report_date) AS known_conversions
        FROM anchors LEFT JOIN facts ON date BETWEEN anchor_date - 29 AND anchor_date GROUP BY ALL)
    SELECT report_date, anchor_date, metric, {metric_value("known_")} AS reported_value,
        {metric_value()} AS final_value, {relative_change("final_value", "reported_value")} AS revision
    FROM sums, {METRICS}"""

TOP_CAMPAIGNS_BY_ROAS = f"""
    WITH sums AS (
        SELECT {CAMPAIGN}, {SPEND_IN_CENTS} AS spend, sum(conversions)::BIGINT AS conversions
        FROM ads_spend WHERE {IN_LAST_30} GROUP BY ALL),
    sides AS (
        SELECT *, {roas()} AS roas, unnest(['best', 'worst']) AS side
        FROM sums WHERE spend >= 500 AND conversions IS NOT NULL)
    SELECT platform, side, (row_number() OVER (
            PARTITION BY platform, side
            ORDER BY if(side = 'best', -1, 1) * round(roas, 9), spend DESC, account, campaign))::INT AS position,
        account, campaign, spend, conversions, roas
    FROM sides QUALIFY position <= 10"""

CAC_CHANGE_DRIVERS = f"""
    SELECT {CAMPAIGN}, round(coalesce(spend, 0) - coalesce(previous_spend, 0), 6) AS spend_change,
        coalesce(conversions, 0) - coalesce(previous_conversions, 0) AS conversions_change,
        {ratio("spend_change - previous_cac * conversions_change", "all_conversions")} AS contribution
    FROM (
        SELECT *, sum(conversions) OVER () AS all_conversions,
            {ratio("sum(previous_spend) OVER ()", "sum(previous_conversions) OVER ()")} AS previous_cac
        FROM {window_sums(CAMPAIGN)})"""

FUNNEL_RATES = f"""
    SELECT *, {ratio("1000 * spend", "impressions")} AS cpm, {ratio("clicks", "impressions")} AS ctr,
        {ratio("spend", "clicks")} AS cpc, {ratio("conversions", "clicks")} AS conversion_rate, {cac()} AS cac
    FROM (
        SELECT {CAMPAIGN}, device, {SPEND} AS spend, sum(clicks)::BIGINT AS clicks,
            sum(impressions)::BIGINT AS impressions, sum(conversions)::BIGINT AS conversions
        FROM ads_spend WHERE spend + clicks + impressions + conversions IS NOT NULL GROUP BY ALL)"""

SPEND_CONCENTRATION = f"""
    SELECT {CAMPAIGN}, row_number() OVER ranking AS position,
        spend::DOUBLE AS spend, conversions::BIGINT AS conversions,
        {ratio("sum(spend) OVER ranking", "sum(spend) OVER ()")} AS cumulative_share,
        {ratio("sum(spend) OVER ranking", "sum(conversions) OVER ranking")} AS cumulative_cac
    FROM (
        SELECT {CAMPAIGN}, round(sum({EXACT_SPEND}), 2) AS spend, coalesce(sum(conversions), 0) AS conversions
        FROM ads_spend GROUP BY ALL)
    WHERE spend > 0 WINDOW ranking AS (ORDER BY spend DESC, {CAMPAIGN} ROWS UNBOUNDED PRECEDING)"""

CAC_ANOMALY_DAYS = f"""
    WITH days AS (SELECT {CAMPAIGN}, date, {SUMS} FROM ads_spend WHERE date IS NOT NULL GROUP BY ALL),
    baselines AS (
        SELECT *, sum({EXACT_SPEND}) OVER past AS past_spend, sum(conversions) OVER past AS past_conversions FROM days
        WINDOW past AS (
            PARTITION BY {CAMPAIGN} ORDER BY date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
    SELECT {CAMPAIGN}, date, spend, conversions, {cac("past_")} AS baseline_cac,
        spend / baseline_cac / greatest(conversions, 1) AS ratio
    FROM baselines
    WHERE past_spend > 0 AND past_conversions >= 30 AND conversions IS NOT NULL AND round(ratio, 9) > 3"""
