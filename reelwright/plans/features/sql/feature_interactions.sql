SELECT uid, title_id, idx::BIGINT AS new_idx, val FROM tag_projection_features
UNION ALL
SELECT uid, title_id,
       (a.idx + 1) * (SELECT max(idx)::BIGINT + 1 FROM title_tag_features) + b.idx - a.idx::BIGINT * (a.idx + 1) // 2,
       a.val * b.val
FROM tag_projection_features a JOIN tag_projection_features b USING (uid, title_id)
WHERE a.idx <= b.idx
