WITH split AS (
    SELECT kind, entry_id, regexp_extract_all(title, '[\x{4e00}-\x{9fa5}]+|[A-Za-z]+|[0-9]+') AS parts
    FROM search_entries),
pieces AS (
    SELECT kind, entry_id, array_to_string(parts, '') AS whole, left(whole, if(kind = 'subject', 10, 20)) AS cut,
           unnest(parts) AS part, generate_subscripts(parts, 1) AS place
    FROM split),
placed AS (
    SELECT *, (sum(length(part)) OVER (PARTITION BY kind, entry_id ORDER BY place) - length(part))::INT AS skipped
    FROM pieces)
SELECT kind, entry_id, substring(cut, skipped + 1) AS word, 1 - skipped / length(cut) AS weight
FROM placed
WHERE kind IN ('long', 'partner', 'subject') AND skipped < length(cut)
UNION SELECT kind, entry_id, part, 0.5 FROM pieces WHERE kind = 'clip' AND length(part) >= 2
UNION SELECT kind, entry_id, whole, 1 FROM pieces WHERE kind = 'person'
