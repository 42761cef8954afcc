WITH heated AS (
    SELECT sid, content_type, round(sum(score * pow(0.5, (DATE '2024-07-01' - day_p) / 7)), 9) AS heat
    FROM daily_play_scores
    WHERE day_p BETWEEN DATE '2024-06-24' AND DATE '2024-06-30'
    GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY heat DESC, sid, content_type) AS overall_rank,
       row_number() OVER (PARTITION BY content_type ORDER BY heat DESC, sid) AS type_rank
FROM heated
