WITH corpus AS (SELECT DISTINCT run FROM title_runs WHERE ideographic)
SELECT substring(run, i + 1, n) AS word, count(*) AS count,
       round(1000 * ln((SELECT sum(length(run)) FROM corpus) / count(*)))::INT AS cost
FROM (SELECT run, unnest(range(length(run))) AS i FROM corpus), range(1, 5) sizes(n)
WHERE i + n <= length(run)
GROUP BY word
HAVING length(word) = 1 OR count(*) >= 2
