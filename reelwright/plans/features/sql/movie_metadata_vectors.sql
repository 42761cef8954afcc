WITH movies AS (
    SELECT *, min(nullif(release_year, 0)) OVER () AS low, max(nullif(release_year, 0)) OVER () AS high,
           max(duration_min) OVER () AS longest
    FROM movie_metadata_clean),
entries AS (
    SELECT sid, 0 AS field_no, 'release_year' AS field_name, '' AS token,
           CASE WHEN release_year = 0 THEN 0 WHEN low = high THEN 1
                ELSE 0.1e0 + 0.9e0 * (release_year - low) / (high - low) END AS val
    FROM movies
    UNION ALL SELECT sid, 1, 'cast_names', unnest(cast_names), 1 FROM movies
    UNION ALL SELECT sid, 2, 'directors', unnest(directors), 1 FROM movies
    UNION ALL SELECT sid, 3, 'duration_min', '', if(longest > 0, duration_min / longest, 0) FROM movies
    UNION ALL SELECT sid, 4, 'genres', unnest(genres), 1 FROM movies
    UNION ALL SELECT sid, 5, 'areas', unnest(areas), 1 FROM movies
    UNION ALL SELECT sid, 6, 'rating', '', if(rating = 0, 0.45, rating / 10) FROM movies
    UNION ALL SELECT sid, 7, 'languages', unnest(languages), 1 FROM movies
    UNION ALL SELECT sid, 8, 'vip', '', vip FROM movies
    UNION ALL SELECT sid, 9, 'risk', '', risk FROM movies)
SELECT sid, (dense_rank() OVER (ORDER BY field_no, token) - 1)::INT AS idx, field_name, token, val FROM entries
