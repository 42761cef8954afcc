WITH products AS MATERIALIZED (
    SELECT uid, title_id, list_dot_product(factors, vector) AS product FROM viewer_factors JOIN title_vectors ON true)
SELECT uid, title_id, content_type, vip, last_watched, last_shown, coalesce(blocked, false) AS blocked,
       round(product * if(title_id IN (SELECT title_id FROM editor_picks), 1.1e0, 1e0), 9) AS score
FROM products JOIN valid_titles USING (title_id) LEFT JOIN seen_titles USING (uid, title_id)
