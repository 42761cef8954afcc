WITH rounded AS (SELECT *, [round(x, 9) FOR x IN factors] AS axes FROM channel_viewers),
components AS (
    SELECT content_type, (list_position(axes, list_max(axes)) - 1 + if(content_type = 'movie', 3000, 0))::INT AS group_id,
           unnest(range(128)) AS axis, unnest(factors) AS x
    FROM rounded),
means AS (SELECT content_type, group_id, axis, avg(x) AS x FROM components GROUP BY ALL),
centres AS (SELECT content_type, group_id, list(x ORDER BY axis) AS centre FROM means GROUP BY ALL),
listed AS (
    SELECT subject_id, content_type, unnest(item_sids) AS sid, generate_subscripts(item_sids, 1) AS place
    FROM subjects
    WHERE status = 1 AND page_mode = 1),
once AS (SELECT subject_id, content_type, sid, min(place) AS place FROM listed WHERE sid IS NOT NULL GROUP BY ALL),
scored AS (
    SELECT o.*, group_id,
           round(coalesce(list_dot_product(vector, centre) / nullif(
               sqrt(list_dot_product(vector, vector) * list_dot_product(centre, centre)), 0), 0), 9) AS similarity
    FROM once o
    JOIN centres USING (content_type)
    LEFT JOIN current_programs c USING (sid)
    LEFT JOIN title_vectors v ON v.title_id = coalesce(c.title_id, o.sid))
SELECT subject_id, group_id, content_type, list(sid ORDER BY similarity DESC, place) AS items FROM scored GROUP BY ALL
