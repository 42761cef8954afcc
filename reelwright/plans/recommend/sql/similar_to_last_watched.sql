WITH anchors AS (
    SELECT uid, first(title_id ORDER BY optime DESC, title_id) AS anchor
    FROM total_scores
    WHERE content_type = 'movie' AND score >= 0.5
    GROUP BY ALL)
SELECT a.uid, row_number() OVER (PARTITION BY a.uid ORDER BY m.rank)::INT AS rank, item AS title_id, anchor
FROM anchors a
JOIN similar_mix m ON m.title_id = anchor
LEFT JOIN seen_titles s ON s.uid = a.uid AND s.title_id = item
WHERE (last_watched >= DATE '2023-09-05' OR last_shown >= DATE '2024-06-25') IS NOT TRUE
