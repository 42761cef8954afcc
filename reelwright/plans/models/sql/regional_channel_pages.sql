WITH entries AS (
    SELECT subject_id, group_id, content_type, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM group_page_order),
rated AS (
    SELECT e.*, coalesce(if(c.sid IS NULL, v.risk, c.risk_flag), 0) AS risk, unnest([0, 1, 2]) AS risk_level
    FROM entries e
    LEFT JOIN current_programs c ON c.sid = item
    LEFT JOIN valid_titles v ON v.title_id = item)
SELECT subject_id, group_id, risk_level, content_type,
       coalesce(list(item ORDER BY place) FILTER (risk <= 2 - risk_level), []) AS items,
       (count(*) FILTER (risk <= 2 - risk_level))::INT AS n_items
FROM rated
GROUP BY ALL
