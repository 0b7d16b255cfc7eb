sheet_hours AS (
  SELECT CAST(epoch_ms(day_ms + 8 * 3600 * 1000) AS DATE) AS day, CAST(round_even(avg(hours), 0) AS BIGINT) AS hours, count(*) AS entries
  FROM delivery_hours GROUP BY 1
)
