WITH spread AS (
    SELECT title_id, linked AS cluster_id, round(closeness * strength, 9) AS raw
    FROM title_closeness JOIN cluster_links USING (cluster_id)
    WHERE content_type = 'movie'),
kept AS (
    SELECT * FROM spread QUALIFY percent_rank() OVER (PARTITION BY cluster_id ORDER BY raw) BETWEEN 0.001 AND 0.999)
SELECT *, coalesce((raw - min(raw) OVER own) / nullif(max(raw) OVER own - min(raw) OVER own, 0), 0) AS val
FROM kept
WINDOW own AS (PARTITION BY cluster_id)
