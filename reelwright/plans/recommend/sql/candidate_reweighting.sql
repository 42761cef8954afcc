WITH weighted AS (
    SELECT uid, title_id, rank AS old_rank,
           round(score * if(title_id IN (SELECT title_id FROM editor_picks), 1.1e0, 1) * if(blocked IS NULL, 1, 0.5e0), 9)
               AS score
    FROM search_click_candidates LEFT JOIN seen_titles USING (uid, title_id))
SELECT uid, title_id, old_rank, row_number() OVER (PARTITION BY uid ORDER BY score DESC, old_rank)::INT AS new_rank, score
FROM weighted
