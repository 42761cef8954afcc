SELECT title_id, sid, title, content_type, coalesce(risk_flag, 0) AS risk,
       coalesce(bool_or(supply_type = 'vip') OVER copies, false) AS vip,
       (count(*) OVER copies)::INT AS n_sources
FROM eligible_programs
WINDOW copies AS (PARTITION BY title_id)
QUALIFY row_number() OVER (
    PARTITION BY title_id ORDER BY (copyright_code IS NULL OR starts_with(copyright_code, 'src_a')) DESC, sid) = 1
