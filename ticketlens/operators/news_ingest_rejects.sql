-- News pages without a readable hit count (DuckDB).
WITH r AS (SELECT DISTINCT response_id, team, fetched_at, body FROM responses WHERE kind = 'news'),
v AS (SELECT *, regexp_replace(body, '(?is)<script\b.*?(</script\s*>|$)|<!--.*?(-->|$)', '', 'g') AS vis FROM r),
d AS (
    SELECT *,
        regexp_matches(vis, '(?is)<div\s(?:[^>]*?\s)?class\s*=\s*"mod-paginator mod-results mod-results-header"[^>]*>') AS found,
        regexp_extract(vis, '(?is)<div\s(?:[^>]*?\s)?class\s*=\s*"mod-paginator mod-results mod-results-header"[^>]*>(.*?)(?:</div\s*>|$)', 1) AS inner_html
    FROM v
),
t AS (
    SELECT *, split_part(regexp_replace(regexp_replace(inner_html, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g'), ' ', 1) AS tok
    FROM d
)
SELECT response_id, team, CASE WHEN body IS NULL THEN 'failed_fetch' ELSE 'no_count' END AS reason
FROM t
WHERE body IS NULL OR NOT coalesce(found AND regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL, false)
