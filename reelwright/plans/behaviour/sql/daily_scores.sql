SELECT *, 'play' AS score_source FROM daily_play_scores
UNION ALL BY NAME
SELECT * FROM daily_action_scores
