SELECT tier, search_key, content_type,
       row_number() OVER (PARTITION BY tier, search_key, content_type ORDER BY score DESC, entry_id, kind)::INT AS rank,
       kind, entry_id, highlight, score
FROM (SELECT unnest([0, 1, 2]) AS tier, * FROM search_postings)
WHERE risk + tier <= 2
QUALIFY rank <= 25
