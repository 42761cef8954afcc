SELECT 'M' || strftime(day_p, '%Y%m') AS month_tag, score_source, uid, id_kind, sid, content_type,
       max(optime) AS optime, round(sum(score), 9) AS score
FROM daily_scores
GROUP BY ALL
