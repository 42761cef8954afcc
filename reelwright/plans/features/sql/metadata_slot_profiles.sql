WITH fields AS (
    SELECT title_id, unnest(['cast_names', 'directors', 'genres', 'areas', 'languages']) AS field_name,
           unnest([cast_names, directors, genres, areas, languages]) AS tokens
    FROM valid_titles JOIN movie_metadata_clean USING (sid)),
described AS (SELECT title_id, field_name, unnest(tokens[1:5]) AS token FROM fields),
train AS (SELECT * FROM train_test_split WHERE split = 'train'),
strengths AS (
    SELECT uid, field_name, token, round(sum(label * label), 9) AS strength
    FROM train JOIN described USING (title_id)
    WHERE token <> 'missing'
    GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uid, field_name ORDER BY strength DESC, token) AS slot FROM strengths),
viewer_fields AS (
    SELECT DISTINCT uid, unnest(['cast_names', 'directors', 'genres', 'areas', 'languages']) AS field_name FROM train),
slots AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS slot FROM viewer_fields)
SELECT uid, field_name, slot, coalesce(token, 'missing') AS token, coalesce(strength, 0) AS strength
FROM slots LEFT JOIN ranked USING (uid, field_name, slot)
