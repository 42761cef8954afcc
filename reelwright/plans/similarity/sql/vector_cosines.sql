SELECT a.title_id, b.title_id AS item,
       round(coalesce(list_dot_product(a.vector, b.vector) / nullif(
           sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0), 0), 9) AS similarity
FROM title_vectors a JOIN title_vectors b ON a.content_type = b.content_type AND a.title_id <> b.title_id
