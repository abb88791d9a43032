"""DuckDB SQL equivalents of the models that have a closed-form solution."""

from spendmill.plans.shared_sql import CAMPAIGN, SPEND_IN_CENTS

SPEND_RESPONSE_CURVES = f"""
    WITH days AS (
        SELECT {CAMPAIGN}, date, {SPEND_IN_CENTS} AS spend, sum(conversions) AS conversions
        FROM ads_spend WHERE date IS NOT NULL GROUP BY ALL),
    logs AS (SELECT *, ln(spend) AS x, ln(conversions) AS y FROM days WHERE spend > 0 AND conversions > 0)
    SELECT {CAMPAIGN}, count(*) AS day_count, if(count(DISTINCT conversions) = 1, 0, regr_slope(y, x)) AS elasticity,
        exp(regr_intercept(y, x)) AS scale, if(count(DISTINCT conversions) = 1, NULL, regr_r2(y, x)) AS r_squared
    FROM logs GROUP BY {CAMPAIGN} HAVING count(*) >= 14 AND count(DISTINCT spend) > 1"""
