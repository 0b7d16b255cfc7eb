WITH d AS (SELECT DATE '2025-09-01' AS day UNION ALL SELECT DATE '2025-09-02'),
s AS (SELECT DISTINCT day, unnest([strftime(day, '%Y-%m-%d'), strftime(day, '%d.%m.%Y'),
        CAST(year(day) AS VARCHAR) || '/' || CAST(month(day) AS VARCHAR) || '/' || CAST(day(day) AS VARCHAR), strftime(day, '%Y/%m/%d')]) AS spelling FROM d)
SELECT t.report_id, t.position, t.campaign_id, t.sku, s.day FROM template_ad_rows t JOIN s ON trim(t.date) = s.spelling
WHERE t.date IS NOT NULL AND t.sku IS NOT NULL
