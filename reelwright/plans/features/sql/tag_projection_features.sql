WITH tagged AS (
    SELECT *, sum(weight * label * label) FILTER (split = 'train') OVER (PARTITION BY uid, idx) AS strength
    FROM train_test_split JOIN title_tag_features USING (title_id))
SELECT uid, title_id, idx, split, label, strength * weight AS val FROM tagged WHERE strength IS NOT NULL
