WITH tiles AS (
    SELECT day_p, if(account_id > 0, account_id::VARCHAR, user_id) AS uid, access_area, focus_list,
           unnest(recommend_list) AS tile
    FROM client_log
    WHERE log_type = 'exposure'),
shown AS (
    SELECT *, tile.content_id AS sid
    FROM tiles
    WHERE uid IS NOT NULL AND tile.location_index > 1 AND length(tile.content_id) BETWEEN 1 AND 15)
SELECT 'portalRecommend' AS biz, day_p, uid, sid FROM shown WHERE access_area = 'recommendation'
UNION
SELECT 'memberArea', day_p, uid, sid FROM shown WHERE access_area = 'memberArea'
UNION
SELECT 'portalRecommend_ex', day_p, uid, sid FROM shown
WHERE access_area = 'recommendation' AND list_has_any(focus_list, ['9', '10', '11', '12', '13'])
