WITH fields AS (
    SELECT uid, title_id, split, label, unnest(range(5)) AS field_no,
           unnest(['cast_names', 'directors', 'genres', 'areas', 'languages']) AS field_name,
           unnest([cast_names, directors, genres, areas, languages]) AS tokens
    FROM train_test_split LEFT JOIN valid_titles USING (title_id) LEFT JOIN movie_metadata_clean USING (sid)),
slots AS (
    SELECT *, nullif(tokens[place], 'missing') AS token FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS place FROM fields))
SELECT uid, title_id, split, label, list(coalesce(strength, 0) ORDER BY field_no, place) AS features
FROM slots LEFT JOIN metadata_slot_profiles USING (uid, field_name, token)
GROUP BY ALL
