WITH rated AS (
    SELECT DISTINCT uid, title_id FROM long_scores WHERE optime >= DATE '2023-09-05' AND optime < DATE '2024-07-01'),
components AS (SELECT uid, unnest(range(128)) AS axis, unnest(vector) AS x FROM rated JOIN title_vectors USING (title_id)),
means AS (SELECT uid, axis, avg(x) AS x FROM components GROUP BY ALL)
SELECT uid, list(x ORDER BY axis) AS factors FROM means GROUP BY ALL
