WITH reached AS (
  SELECT status, count(DISTINCT shipment_id) AS shipments
  FROM shipment_log WHERE shipment_id IS NOT NULL GROUP BY status
), funnel AS (
  SELECT c.stage_idx, c.status, coalesce(r.shipments, 0) AS shipments
  FROM stage_catalog c LEFT JOIN reached r ON r.status = c.status
)
SELECT stage_idx, status, shipments,
  CASE WHEN (SELECT shipments FROM funnel WHERE stage_idx = 0) > 0
       THEN 100.0 * shipments / (SELECT shipments FROM funnel WHERE stage_idx = 0) END AS pct_of_created
FROM funnel
