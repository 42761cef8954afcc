SELECT 'long' AS kind, sid AS entry_id, content_type, title, risk FROM valid_titles
UNION ALL
SELECT 'clip', sid, content_type, title, risk_flag
FROM current_programs
WHERE status = 1 AND title IS NOT NULL AND risk_flag IS NOT NULL AND update_time IS NOT NULL
  AND (content_type IN ('game', 'mv') OR (content_type IN ('hot', 'sports') AND update_time >= DATE '2024-01-03'))
UNION ALL
SELECT 'subject', code, 'subject', title, if(copyright = 1, 0, 1)
FROM subjects
WHERE status = 1 AND code IS NOT NULL AND title IS NOT NULL
QUALIFY subject_id = max(subject_id) OVER (PARTITION BY code)
UNION ALL
SELECT 'person', person.person_sid, 'person', min(person.name), 0
FROM (SELECT unnest(people) AS person FROM current_programs)
WHERE person.person_sid IS NOT NULL AND person.name IS NOT NULL
GROUP BY person.person_sid
UNION ALL
SELECT 'partner', sid, program_type, title, 2 FROM partner_titles
