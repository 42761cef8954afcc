WITH run_days AS (SELECT DATE '2024-06-24' + step::INT AS run_day FROM range(1, 8) steps(step)),
aged AS (
    SELECT run_day, uid, run_day - optime::DATE AS age
    FROM long_scores JOIN run_days ON optime::DATE BETWEEN run_day - 90 AND run_day - 1)
SELECT run_day, uid,
       count(*) FILTER (age <= 1) AS ops_1, count(*) FILTER (age <= 7) AS ops_7,
       count(*) FILTER (age <= 30) AS ops_30, count(*) AS ops_90,
       (count(DISTINCT age) FILTER (age <= 7))::INT AS days_7, (count(DISTINCT age) FILTER (age <= 30))::INT AS days_30,
       count(DISTINCT age)::INT AS days_90
FROM aged
GROUP BY ALL
