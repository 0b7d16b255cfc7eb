-- needs: search_loaded
WITH d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2025-03-01', DATE '2025-10-01', INTERVAL 1 DAY)),
r AS (SELECT day, count(*) AS n FROM search_loaded GROUP BY day),
f AS (SELECT day, count(DISTINCT fetch_id) AS k FROM search_ad_rows GROUP BY day)
SELECT d.day, coalesce(r.n, 0) AS rows, coalesce(f.k, 0) AS downloads, coalesce(r.n, 0) = 0 AS missing
FROM d LEFT JOIN r USING (day) LEFT JOIN f USING (day)
