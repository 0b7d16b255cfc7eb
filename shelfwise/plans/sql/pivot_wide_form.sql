-- needs: pivot_rows
SELECT cluster, CAST(coalesce(sum(amount) FILTER (WHERE month = '2025-03'), 0) AS DOUBLE) AS m_2025_03, CAST(coalesce(sum(amount) FILTER (WHERE month = '2025-04'), 0) AS DOUBLE) AS m_2025_04, CAST(coalesce(sum(amount) FILTER (WHERE month = '2025-05'), 0) AS DOUBLE) AS m_2025_05, CAST(coalesce(sum(amount) FILTER (WHERE month = '2025-06'), 0) AS DOUBLE) AS m_2025_06, CAST(coalesce(sum(amount) FILTER (WHERE month = '2025-07'), 0) AS DOUBLE) AS m_2025_07, CAST(coalesce(sum(amount) FILTER (WHERE month = '2025-08'), 0) AS DOUBLE) AS m_2025_08, CAST(coalesce(sum(amount) FILTER (WHERE month = '2025-09'), 0) AS DOUBLE) AS m_2025_09 FROM pivot_rows GROUP BY cluster
