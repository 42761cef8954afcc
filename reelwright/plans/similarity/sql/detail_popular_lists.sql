WITH offered AS (
    SELECT list_name, v.title_id, p.title_id AS item, score, true AS popular
    FROM valid_titles v JOIN popular_titles p ON p.content_type = v.content_type AND p.title_id <> v.title_id
    UNION ALL SELECT 'hot', title_id, item, 1 / rank + 10, false FROM similar_mix
    UNION ALL SELECT 'vip', title_id, item, 1 / rank - 100, false FROM similar_mix),
once AS (SELECT * FROM offered QUALIFY popular = max(popular) OVER (PARTITION BY list_name, title_id, item))
SELECT list_name, title_id, row_number() OVER (PARTITION BY list_name, title_id ORDER BY score DESC, item)::INT AS rank,
       item, score, popular
FROM once
