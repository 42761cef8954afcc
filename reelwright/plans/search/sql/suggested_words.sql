WITH title_words AS (
    SELECT kind, entry_id, unnest(regexp_extract_all(
               left(title, if(kind = 'long', 20, 10)), '[\x{4e00}-\x{9fa5}]+|[A-Za-z]+|[0-9]+')) AS word
    FROM search_entries
    WHERE kind IN ('long', 'subject')),
casts AS (SELECT sid, unnest(people).person_sid AS entry_id FROM current_programs),
words AS (
    SELECT * FROM title_words WHERE length(word) >= 2
    UNION SELECT 'long', sid, title FROM casts JOIN search_entries USING (entry_id) WHERE kind = 'person'
    UNION SELECT kind, entry_id, title FROM search_entries WHERE kind = 'person'),
best AS (
    SELECT kind, entry_id, trunc(max(score)::DECIMAL(30, 9) * 1000)::DOUBLE / 1000 AS score
    FROM search_postings
    GROUP BY ALL)
SELECT * FROM words JOIN best USING (kind, entry_id) JOIN search_entries USING (kind, entry_id)
