SELECT priority, sum(weight * revenue) / sum(weight * weight) AS rate, count(*) AS rows
FROM shipment_log
WHERE weight IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(weight) AND NOT isnan(revenue) AND weight > 0
GROUP BY priority
