WITH split AS (
    SELECT *, [[person.name FOR person IN people], string_split(directors, '|'), string_split(genres, '|')]
           || [regexp_split_to_array(regexp_replace(replace(nullif(x, 'null'), '&nbsp;', ''), '[ "\[\]]', '', 'g'),
                                     '[|/,;，。]')
               FOR x IN [areas, languages]] AS raw_lists
    FROM current_programs
    WHERE content_type = 'movie' AND video_type = 0 AND feature_type = 1 AND status = 1),
tidy AS (
    SELECT *, [if(len(kept) > 0, kept, ['missing']) FOR kept IN
               [list_filter(xs, lambda x, i: x <> '' AND list_position(xs, x) = i) FOR xs IN raw_lists]] AS lists
    FROM split)
SELECT sid, CASE WHEN release_year = 209 THEN 2019 ELSE coalesce(release_year, 0) END AS release_year,
       CASE WHEN duration_min > 220 THEN 90 ELSE coalesce(duration_min, 0) END AS duration_min,
       if(isfinite(rating) AND rating < 10, rating, 0) AS rating,
       lists[1] AS cast_names, lists[2] AS directors, lists[3] AS genres, lists[4] AS areas, lists[5] AS languages,
       if(supply_type = 'vip', 1, 0) AS vip, CASE risk_flag WHEN 1 THEN 0.5e0 WHEN 2 THEN 1 ELSE 0 END AS risk
FROM tidy
