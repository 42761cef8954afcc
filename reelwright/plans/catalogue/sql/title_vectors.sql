WITH fields AS (SELECT *, string_split(line, ',') AS parts FROM vector_lines),
parsed AS (
    SELECT content_type, line, parts[1] AS sid,
           [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(x AS DOUBLE) END
            FOR x IN parts[-128:]] AS vector
    FROM fields
    WHERE len(parts) >= 129 AND parts[1] <> '')
SELECT v.title_id, v.content_type, p.vector
FROM parsed p
LEFT JOIN current_programs c USING (sid)
JOIN valid_titles v ON v.title_id = coalesce(c.title_id, p.sid) AND v.content_type = p.content_type
WHERE len([x FOR x IN p.vector IF isfinite(x)]) = 128
QUALIFY row_number() OVER (PARTITION BY v.title_id ORDER BY p.line) = 1
