-- Ancestor chains walked from parent pointers, compared with the stored lists (DuckDB).
-- A walk stops at a root, after a parent missing from the table, or before a repeated id.
WITH RECURSIVE walk(genre_id, ancestors, nxt, open) AS (
    SELECT genre_id, CAST([] AS BIGINT[]), genre_parent, genre_parent IS NOT NULL FROM genres
    UNION ALL
    SELECT w.genre_id,
           CASE WHEN w.nxt = w.genre_id OR list_contains(w.ancestors, w.nxt) THEN w.ancestors
                ELSE list_append(w.ancestors, w.nxt) END,
           g.genre_parent,
           NOT (w.nxt = w.genre_id OR list_contains(w.ancestors, w.nxt))
               AND g.genre_id IS NOT NULL AND g.genre_parent IS NOT NULL
    FROM walk w LEFT JOIN genres g ON g.genre_id = w.nxt
    WHERE w.open
)
SELECT w.genre_id, w.ancestors, CAST(len(w.ancestors) AS INTEGER) AS depth,
       coalesce(w.ancestors = s.ancestor_genre_ids, false) AS matches_stored
FROM walk w JOIN genres s ON s.genre_id = w.genre_id
WHERE NOT w.open
