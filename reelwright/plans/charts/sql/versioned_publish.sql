SELECT step_no, max(day_p) AS served_day, count(day_p) AS n_rows, count(DISTINCT sid) AS n_sids
FROM (VALUES (1, 28), (2, 29), (3, 29), (4, 30), (5, 29)) steps(step_no, served)
LEFT JOIN video_scores ON day_p = make_date(2024, 6, served)
GROUP BY ALL
