"""DuckDB SQL equivalents of the exact template search jobs."""

from spendmill.plans.answering_sql import INTENT_FLAGS
from spendmill.plans.shared_sql import (
    ANCHOR,
    COMPARISON,
    METRICS,
    current_and_previous_sums,
)
from spendmill.schema import DIMENSIONS

_IS_VALID_EMBEDDING = """len(embedding) = 48 AND len([x FOR x IN embedding IF isfinite(x)]) = 48
    AND len([x FOR x IN embedding IF x <> 0]) > 0"""

MATCH_TEMPLATES_BY_VECTOR = f"""
    WITH asked AS MATERIALIZED (SELECT question_id, embedding::DOUBLE[] AS vector FROM questions WHERE {_IS_VALID_EMBEDDING}),
    offered AS MATERIALIZED (SELECT template_id, embedding::DOUBLE[] AS vector FROM query_templates WHERE {_IS_VALID_EMBEDDING}),
    best AS (
        SELECT question_id, closest.* FROM asked, LATERAL (
            SELECT template_id, list_cosine_similarity(asked.vector, offered.vector) AS similarity
            FROM offered ORDER BY round(similarity, 9) DESC, template_id LIMIT 1) closest)
    SELECT question_id, template_id, similarity, coalesce(similarity >= 0.6, false) AS accepted
    FROM questions LEFT JOIN best USING (question_id)"""

_GROUP_VALUE = " ".join(f"WHEN '{name}' THEN {name}" for name in DIMENSIONS)
ANSWER_QUESTIONS_BY_TEMPLATE = f"""
    WITH sums AS (
        SELECT template_id, CASE group_by {_GROUP_VALUE} END AS group_value, {current_and_previous_sums("age < window_days")}
        FROM query_templates LEFT JOIN (SELECT *, {ANCHOR} - date AS age FROM ads_spend)
            ON age >= 0 AND age < window_days * if(mode = 'compare', 2, 1)
        WHERE age IS NOT NULL OR group_by IS NULL GROUP BY ALL)
    SELECT question_id, template_id, group_value, {COMPARISON}
    FROM ({MATCH_TEMPLATES_BY_VECTOR}) JOIN sums USING (template_id), {METRICS} WHERE accepted"""

MATCH_TEMPLATES_BY_WORDS = r"""
    WITH texts AS (
        SELECT true AS is_question, question_id AS id, question AS text FROM questions
        UNION ALL SELECT false, template_id, wording FROM query_templates),
    counts AS (
        SELECT is_question, id, word, count(*) AS occurrences
        FROM (SELECT *, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\pL\pN]+')) AS word FROM texts)
        GROUP BY ALL),
    weights AS (
        SELECT *, occurrences * (1 + ln((1 + (SELECT count(DISTINCT id) FROM counts WHERE is_question))
            / (1 + count(*) FILTER (is_question) OVER (PARTITION BY word)))) AS weight
        FROM counts),
    units AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY is_question, id)) AS unit FROM weights),
    scores AS (
        SELECT asked.id AS question_id, offered.id AS template_id, sum(asked.unit * offered.unit) AS similarity
        FROM units asked JOIN units offered USING (word)
        WHERE asked.is_question AND NOT offered.is_question GROUP BY ALL)
    SELECT question_id,
        (row_number() OVER (PARTITION BY question_id ORDER BY round(similarity, 9) DESC, template_id))::INT AS position,
        template_id, similarity
    FROM scores QUALIFY position <= 3"""

EVALUATE_QUESTION_ROUTERS = f"""
    WITH choices AS (
        SELECT 'keywords' AS router, question_id, (
            SELECT min(template_id) FROM query_templates
            WHERE mode = 'compare' AND window_days = 30 AND group_by IS NULL
        ) AS choice
        FROM (SELECT *, {INTENT_FLAGS} FROM questions) WHERE has_kpi AND has_compare AND has_last_30 AND has_prior_30
        UNION ALL SELECT 'vector', question_id, template_id FROM ({MATCH_TEMPLATES_BY_VECTOR}) WHERE accepted
        UNION ALL SELECT 'words', question_id, template_id FROM ({MATCH_TEMPLATES_BY_WORDS}) WHERE position = 1),
    scored AS MATERIALIZED (
        SELECT router, label, choice FROM (
            SELECT question_id, template_id AS label, unnest(['keywords', 'vector', 'words']) AS router
            FROM questions JOIN question_labels USING (question_id))
        LEFT JOIN choices USING (router, question_id)),
    classes AS (SELECT DISTINCT router, unnest([label, choice]) AS template_id FROM scored)
    SELECT router, template_id, count(*) FILTER (label IS NOT DISTINCT FROM template_id) AS labelled,
        count(*) FILTER (choice IS NOT DISTINCT FROM template_id) AS chosen,
        count(*) FILTER (label IS NOT DISTINCT FROM template_id AND choice IS NOT DISTINCT FROM label) AS correct,
        correct / nullif(chosen, 0) AS "precision", correct / nullif(labelled, 0) AS recall,
        2 * correct / (labelled + chosen) AS f1
    FROM classes JOIN scored USING (router) GROUP BY router, template_id"""
