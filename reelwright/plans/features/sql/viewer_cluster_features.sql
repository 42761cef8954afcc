WITH likings AS (
    SELECT uid, cluster_id, sum(score * greatest(pow(0.998, recency), 0.5) * closeness) AS liking
    FROM serving_history JOIN title_closeness USING (title_id)
    WHERE content_type = 'movie'
    GROUP BY ALL),
spread AS (
    SELECT uid, linked AS cluster_id, round(max(liking * strength), 9) AS raw
    FROM likings JOIN cluster_links USING (cluster_id)
    GROUP BY ALL),
kept AS (
    SELECT * FROM spread QUALIFY percent_rank() OVER (PARTITION BY cluster_id ORDER BY raw) BETWEEN 0.001 AND 0.999)
SELECT *, coalesce((raw - min(raw) OVER own) / nullif(max(raw) OVER own - min(raw) OVER own, 0), 0) AS val
FROM kept
WINDOW own AS (PARTITION BY cluster_id)
