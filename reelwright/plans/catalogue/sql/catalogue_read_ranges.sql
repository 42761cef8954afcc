WITH numbered AS (
    SELECT program_sk, row_number() OVER (ORDER BY program_sk) - 1 AS place, count(*) OVER () AS n FROM programs),
sized AS (
    SELECT *, CASE WHEN n <= 1e5 THEN 10 WHEN n <= 5e5 THEN 20 WHEN n <= 1e6 THEN 50 WHEN n <= 5e6 THEN 100
                   WHEN n <= 1e7 THEN 200 WHEN n <= 1e8 THEN 500 ELSE 1000 END AS p
    FROM numbered)
SELECT (CASE WHEN n < p THEN 1 ELSE least(place // (n // p), p) + 1 END)::INT AS range_no,
       min(program_sk) AS low_sk, max(program_sk) AS high_sk, count(*) AS n_rows
FROM sized
GROUP BY 1
