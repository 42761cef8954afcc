WITH allowed AS (
    SELECT 'home' AS list_name, uid, title_id, score FROM factor_scores WHERE NOT blocked
    UNION ALL SELECT 'vip', uid, title_id, score FROM factor_scores WHERE vip AND NOT blocked
    UNION ALL SELECT 'movie', uid, title_id, score FROM factor_scores
    WHERE content_type = 'movie' AND (last_watched >= DATE '2024-05-02' OR last_shown >= DATE '2024-06-25') IS NOT TRUE)
SELECT list_name, uid, row_number() OVER (PARTITION BY list_name, uid ORDER BY score DESC, title_id)::INT AS rank,
       title_id, score
FROM allowed
QUALIFY rank <= if(list_name = 'vip', 100, 300)
