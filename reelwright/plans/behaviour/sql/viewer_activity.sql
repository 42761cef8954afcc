SELECT * EXCLUDE (run_day) FROM viewer_activity_incremental WHERE run_day = DATE '2024-07-01'
