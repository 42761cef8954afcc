WITH RECURSIVE edges AS (
    SELECT run, i, list({'size': n, 'cost': cost}) AS choices
    FROM (SELECT DISTINCT run, unnest(range(length(run))) AS i FROM title_runs WHERE ideographic)
    JOIN range(1, 5) sizes(n) ON i + n <= length(run)
    JOIN title_lexicon ON word = substring(run, i + 1, n)
    GROUP BY ALL),
-- From the right: the best splits from i on, and from the next three places. Sizes are negative, so longer is less.
tails AS (
    SELECT DISTINCT run, length(run) AS i, [{'total': 0::BIGINT, 'sizes': []::BIGINT[]}] AS best FROM edges
    UNION ALL
    SELECT run, e.i, [list_sort([{'total': c.cost + best[c.size].total, 'sizes': [-c.size] || best[c.size].sizes}
                                 FOR c IN choices])[1]] || best[:3]
    FROM tails t JOIN edges e USING (run)
    WHERE e.i = t.i - 1),
sized AS (
    SELECT r.*, if(ideographic, best[1].sizes, [-length(run)]) AS sizes
    FROM title_runs r LEFT JOIN (SELECT * FROM tails WHERE i = 0) USING (run)),
placed AS (
    SELECT *, (skipped - list_sum(sizes[:k]) + sizes[k])::INT AS start,
           left(whole, CASE WHEN kind = 'subject' THEN 10 WHEN kind IN ('long', 'partner') THEN 20 END) AS cut
    FROM (SELECT *, generate_subscripts(sizes, 1) AS k FROM sized))
SELECT kind, entry_id, start, substring(whole, start + 1, -sizes[k]) AS word,
       if(start < length(cut), substring(cut, start + 1), NULL) AS suffix,
       if(start < length(cut), 1 - start / length(cut), NULL) AS weight
FROM placed
