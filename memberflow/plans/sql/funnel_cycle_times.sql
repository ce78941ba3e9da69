-- Days from creation to each milestone of closed opportunities.
SELECT lead_source, milestone, count(*) FILTER (days >= 0)::BIGINT AS reached, count(*) FILTER (days < 0)::BIGINT AS out_of_order,
       quantile_cont(days, 0.5) FILTER (days >= 0)::DOUBLE AS median_days, quantile_cont(days, 0.9) FILTER (days >= 0)::DOUBLE AS p90_days
FROM (SELECT c.lead_source, m.milestone, date_diff('day', c.created_at::DATE, (CASE m.milestone WHEN 'review_set' THEN c.review_set_at
        WHEN 'review_done' THEN c.review_done_at WHEN 'meeting_set' THEN c.meeting_set_at ELSE t.disposition_at END)::DATE) AS days
      FROM {{closed_opportunities}} c JOIN {{parse_opportunity_dates}} t USING (opportunity_id)
      CROSS JOIN (VALUES ('review_set'), ('review_done'), ('meeting_set'), ('disposition')) m(milestone)
      WHERE c.created_at IS NOT NULL) d
GROUP BY lead_source, milestone
