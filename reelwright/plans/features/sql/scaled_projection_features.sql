SELECT uid, title_id, idx, split, round(val / max(val) OVER tag, 9) AS max_scaled,
       round(if(round(stddev_samp(val) OVER tag, 9) >= 0.1, (val - avg(val) OVER tag) / stddev_samp(val) OVER tag, val), 9)
           AS z_scaled
FROM tag_projection_features
WINDOW tag AS (PARTITION BY split, idx)
