WITH stored AS (
    SELECT 'daily_play_scores' AS table_name, strftime(day_p, '%Y%m%d') AS partition_tag, score FROM daily_play_scores
    UNION ALL SELECT 'daily_action_scores', strftime(day_p, '%Y%m%d'), score FROM daily_action_scores
    UNION ALL SELECT 'monthly_score_rollup', month_tag, score FROM monthly_score_rollup
    UNION ALL SELECT 'total_scores', 'V1', score FROM total_scores)
SELECT table_name, partition_tag, count(*) AS n_rows, sum(score) AS score_sum FROM stored GROUP BY ALL
