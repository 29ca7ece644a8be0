"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

QUALITY_VERDICTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT row, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM placed WINDOW in_text AS (PARTITION BY row ORDER BY place)),
repeated AS (
    SELECT row, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1),
covered AS (
    SELECT row, count(DISTINCT place) AS n
    FROM (SELECT row, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY row),
measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines, coalesce(n, 0) AS n_repeat_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           length(regexp_replace(whole, '[^\pL\pM]', '', 'g')) AS n_letters,
           length(regexp_replace(whole, '\P{Lu}', '', 'g')) AS n_capitals,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM split LEFT JOIN covered USING (row))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND (n_dup_lines <= 2 OR 10 * n_dup_lines <= 3 * n_lines) AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words AND 5 * n_letters >= 3 * word_chars
           AND 2 * n_capitals <= n_letters AS kept
FROM measured"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to, url
FROM payloads"""
