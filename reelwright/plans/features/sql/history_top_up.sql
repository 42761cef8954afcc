WITH lengths AS (SELECT uid, count(*)::INT AS n_train FROM train_test_split WHERE split = 'train' GROUP BY ALL)
SELECT uid, title_id, score, n_train
FROM factor_recommendations JOIN lengths USING (uid) ANTI JOIN train_test_split USING (uid, title_id)
WHERE list_name = 'movie'
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY rank) <= 20 - n_train
