SELECT DISTINCT content_type, uid, factors
FROM total_scores JOIN viewer_factors USING (uid)
WHERE optime >= DATE '2024-06-11'
  AND ((content_type IN ('movie', 'kids') AND score > 0.1) OR (content_type IN ('tv', 'comic', 'jilu') AND score > 0.2))
