WITH favourites AS (
    SELECT uid, content_type, cluster_id,
           row_number() OVER (PARTITION BY uid ORDER BY round(affinity, 9) DESC, content_type, cluster_id) AS place
    FROM viewer_cluster_affinity
    QUALIFY place <= 80),
offers AS (
    SELECT uid, place, title_id, content_type, cluster_id
    FROM favourites JOIN title_closeness USING (content_type, cluster_id) LEFT JOIN seen_titles USING (uid, title_id)
    WHERE blocked IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY uid, place ORDER BY closeness DESC, title_id) = 1)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY place)::INT AS rank, title_id, content_type, cluster_id
FROM offers
QUALIFY rank <= 50
