SELECT * FROM total_scores WHERE content_type IN ('movie', 'tv', 'zongyi', 'comic', 'kids', 'jilu')
