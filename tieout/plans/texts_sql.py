"""DuckDB SQL equivalents of the queries in `texts`."""

from tieout.plans.inputs_sql import RECONCILIATION_CTES, embeddings_sql, text_score_sql

EMBED_DESCRIPTIONS = embeddings_sql(
    f"{RECONCILIATION_CTES} SELECT description FROM ledger_rows"
)

TEXT_SIMILARITY_JOIN = f"""{RECONCILIATION_CTES},
counted AS (SELECT account_id, side, coalesce(description, '') AS text, count(*) AS n FROM residual GROUP BY ALL),
text_pairs AS (
    SELECT account_id, b.text AS description_bank, r.text AS description_check, b.n AS bank_rows, r.n AS register_rows
    FROM counted b JOIN counted r USING (account_id) WHERE b.side = 'bank' AND r.side = 'register')
SELECT account_id, description_bank, description_check, round(text_score, 9) AS text_score, bank_rows, register_rows
FROM ({text_score_sql("text_pairs")}) WHERE round(text_score, 9) >= 0.833333333"""

SPELLING_SIMILARITY_JOIN = f"""{RECONCILIATION_CTES},
counted AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, side, coalesce(description, '') AS text, count(*) AS n,
           ' ' || lower(trim(regexp_replace(text, '[^A-Za-z0-9]+', ' ', 'g'))) || ' ' AS padded
    FROM ledger_rows GROUP BY side, text),
grams AS (
    SELECT text_id, side, len(trigrams) AS size, unnest(trigrams) AS trigram
    FROM (SELECT *, list_distinct([padded[i:i + 2] FOR i IN range(1, length(padded) - 1)]) AS trigrams FROM counted)),
alike AS (
    SELECT b.text_id AS one, r.text_id AS other, round(count(*) / sqrt(any_value(b.size * r.size)), 9) AS text_score
    FROM grams b JOIN grams r USING (trigram) WHERE b.side = 'bank' AND r.side = 'register'
    GROUP BY ALL HAVING text_score >= 0.833333333),
links AS MATERIALIZED (SELECT one, other FROM alike UNION ALL SELECT other, one FROM alike),
named AS MATERIALIZED (SELECT text_id, sha256(side || ':' || text) AS own_id FROM counted),
classes AS (
    WITH RECURSIVE reached(text_id, class_id) AS (
        SELECT text_id, own_id FROM named
        UNION
        SELECT other, class_id FROM reached JOIN links ON one = reached.text_id JOIN named ON named.text_id = other
        WHERE class_id < own_id)
    SELECT text_id, min(class_id) AS class_id FROM reached GROUP BY text_id)
SELECT side, text AS description, n AS ledger_rows, class_id, count(other) AS links
FROM counted JOIN classes USING (text_id) LEFT JOIN links ON one = text_id GROUP BY ALL"""

DESCRIPTION_ALIASES = f"""{RECONCILIATION_CTES},
plain AS (
    SELECT account_id, lower(array_to_string(regexp_extract_all(description_bank, '[A-Za-z]+'), ' ')) AS bank_text,
           lower(array_to_string(regexp_extract_all(description_check, '[A-Za-z]+'), ' ')) AS wording
    FROM seeds WHERE bank_text <> '' AND wording <> '')
SELECT bank_text, first(wording ORDER BY uses DESC, wording) AS register_text, max(uses) / count(*) AS share,
       count(*) AS seeds, count(DISTINCT account_id) AS account_count, count(DISTINCT wording) AS wordings
FROM (SELECT *, count(*) OVER (PARTITION BY bank_text, wording) AS uses FROM plain) GROUP BY bank_text"""

DESCRIPTION_FAMILIES = """
WITH RECURSIVE spellings AS (
    SELECT lower(regexp_replace(description, '[^A-Za-z]', '', 'g')) AS spelling, count(*) AS row_count
    FROM bank_statements WHERE spelling <> '' GROUP BY ALL),
shortened AS (
    SELECT spelling, spelling[:place - 1] || spelling[place + 1:] AS shorter
    FROM (SELECT spelling, unnest(range(1, length(spelling) + 1)) AS place FROM spellings WHERE length(spelling) > 5)
    WHERE shorter IN (SELECT spelling FROM spellings)),
links AS (SELECT spelling, shorter AS linked FROM shortened UNION SELECT shorter, spelling FROM shortened),
reach AS (
    SELECT spelling AS origin, spelling FROM spellings
    UNION
    SELECT origin, linked FROM reach JOIN links USING (spelling))
SELECT origin AS spelling, max(row_count) FILTER (s.spelling = origin) AS row_count,
       first(s.spelling ORDER BY s.row_count DESC, s.spelling) AS usual_spelling,
       count(*) AS family_size, sum(s.row_count)::BIGINT AS family_rows
FROM reach JOIN spellings s USING (spelling) GROUP BY origin"""
