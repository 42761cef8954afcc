WITH histories AS (
    SELECT 'serving' AS profile, 0.99e0 AS decay, 0.15e0 AS threshold, * FROM serving_history
    UNION ALL
    SELECT 'train', 0.999, 0.00001, uid, title_id, label, row_number() OVER (PARTITION BY uid ORDER BY optime DESC, title_id)
    FROM train_test_split WHERE split = 'train'),
means AS (
    SELECT profile, threshold, uid, idx, avg(weight * score * greatest(pow(decay, recency), 0.9)) AS mean_val
    FROM histories JOIN title_tag_features USING (title_id)
    GROUP BY ALL),
counted AS (
    SELECT *, count(DISTINCT uid) OVER (PARTITION BY profile) AS viewers,
           count(*) FILTER (mean_val - threshold > 1e-12) OVER (PARTITION BY profile, idx) AS strong
    FROM means),
rare AS (SELECT *, if(strong = 0, mean_val, mean_val * ln(viewers / greatest(strong, 1))) AS idf_val FROM counted),
bounded AS (
    SELECT *, min(idf_val) OVER tag AS low, max(idf_val) OVER tag AS high
    FROM rare
    WINDOW tag AS (PARTITION BY profile, idx))
SELECT profile, uid, idx, mean_val, idf_val, if(high - low < 1e-9, 0, round((idf_val - low) / (high - low), 9)) AS val
FROM bounded
