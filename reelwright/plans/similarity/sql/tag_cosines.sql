WITH normed AS (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY title_id)) AS norm FROM title_tag_features)
SELECT a.title_id, b.title_id AS item, round(sum(a.weight * b.weight) / (a.norm * b.norm), 9) AS similarity
FROM normed a JOIN normed b ON a.content_type = b.content_type AND a.idx = b.idx AND a.title_id <> b.title_id
GROUP BY a.title_id, b.title_id, a.norm, b.norm
