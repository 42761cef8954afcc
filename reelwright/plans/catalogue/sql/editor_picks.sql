SELECT DISTINCT title_id FROM titled_tags WHERE tag_name = 'editor_pick'
