-- Closed or ongoing.
SELECT opportunity_id, stage, CASE WHEN stage IN ('Deal', 'No Deal') THEN 'Closed' ELSE 'Ongoing' END AS closed_status FROM {{opportunities_export_scan}} o
