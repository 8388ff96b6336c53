WITH RECURSIVE edges AS (
  SELECT DISTINCT origin AS src, destination AS dst FROM shipment_log
  WHERE origin IS NOT NULL AND destination IS NOT NULL AND origin <> destination
), paths(from_city, to_city, hops) USING KEY (from_city, to_city) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT p.from_city, e.dst, p.hops + 1
  FROM paths p JOIN edges e ON e.src = p.to_city
  LEFT JOIN recurring.paths q ON q.from_city = p.from_city AND q.to_city = e.dst
  WHERE p.from_city <> e.dst AND q.from_city IS NULL
)
SELECT from_city, to_city, CAST(min(hops) AS INTEGER) AS hops FROM paths GROUP BY from_city, to_city
