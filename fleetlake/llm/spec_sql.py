"""Brute-force DuckDB SQL reference queries that define the expected results of the exact corpus jobs."""

SHINGLE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda first: array_to_string(words[first:first + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT one_id, other_id
    FROM common JOIN sizes one ON one.doc_id = one_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared >= 75 * (one.n_shingles + other.n_shingles - shared)
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, links.other_id FROM reached JOIN links ON one_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS = r"""
WITH urls AS (
    SELECT page_id,
        translate(
            coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        lower(coalesce(regexp_extract(url, '://([^#]*)', 1), '')) AS whole
    FROM pages
), sites (site, start, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), judged AS (
    SELECT page_id, host, path, site || start AS rule, verdict,
        regexp_matches('.' || host, '\.(casino-|poker-|adult-|porn\.|spam-|ads[-.])')
        OR regexp_matches(
            whole, '-(casino|bets|pills)\.|/wp-admin/|/(login|cart)([^\w.%-]|$)|[^\w.%-]sessionid=|\.exe$'
        ) AS unwanted
    FROM urls LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(unwanted, 'block', 'allow')) AS verdict FROM judged
"""

ARCHIVED_PAGES = r"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda digit: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + ((('0x' || substr(sha1(payload), 1 + digit // 4 * 5, 5))::INTEGER >> (15 - digit % 4 * 5)) & 31), 1
    )), '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
"""
