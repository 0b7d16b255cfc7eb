-- needs: order_facts
SELECT product_id, strftime(day, '%Y-%m') AS month, count(*) AS lines,
  count(*) FILTER (WHERE trim(status) = '已送达') AS delivered,
  count(*) FILTER (WHERE trim(status) = '运输中') AS in_transit,
  count(*) FILTER (WHERE trim(status) = '等待发货') AS awaiting,
  count(*) FILTER (WHERE trim(status) = '已取消') AS cancelled,
  count(*) FILTER (WHERE trim(status) = '已退回') AS returned,
  CASE WHEN count(*) FILTER (WHERE trim(status) IN ('已送达', '已退回')) > 0
       THEN CAST(count(*) FILTER (WHERE trim(status) = '已退回') AS DOUBLE) / count(*) FILTER (WHERE trim(status) IN ('已送达', '已退回'))
       ELSE 0.0 END AS return_rate
FROM order_facts GROUP BY ALL
