SELECT day_p, sid, max(video_score) AS popularity FROM video_scores WHERE isfinite(video_score) GROUP BY ALL
