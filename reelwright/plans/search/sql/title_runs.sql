WITH split AS (
    SELECT kind, entry_id, regexp_extract_all(title, '[\x{4e00}-\x{9fa5}]+|[A-Za-z]+|[0-9]+') AS found,
           array_to_string(found, '') AS whole, if(kind = 'person', [whole], found) AS parts
    FROM search_entries
    WHERE len(found) > 0),
runs AS (SELECT kind, entry_id, whole, unnest(parts) AS run, generate_subscripts(parts, 1) AS place FROM split)
SELECT kind, entry_id, whole, run, kind <> 'person' AND unicode(run) > 127 AS ideographic,
       (sum(length(run)) OVER (PARTITION BY kind, entry_id ORDER BY place) - length(run))::INT AS skipped
FROM runs
