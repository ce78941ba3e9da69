-- Lead source shares.
SELECT lead_source, n AS count,
  (h // 100)::VARCHAR || '.' || lpad((h % 100)::VARCHAR, 2, '0') || '%' AS share
FROM (SELECT lead_source, n, CASE WHEN 2 * r > total OR (2 * r = total AND q % 2 = 1) THEN q + 1 ELSE q END AS h
      FROM (SELECT lead_source, n, total, (n * 10000) // total AS q, (n * 10000) % total AS r
            FROM (SELECT lead_source, count(*)::BIGINT AS n, sum(count(*)) OVER ()::BIGINT AS total
                  FROM {{opportunities_export_scan}} o WHERE lead_source IS NOT NULL GROUP BY lead_source) a) b) c
ORDER BY count DESC
