-- Cleaned deals with their length quartile bin.
SELECT c.*, ord AS length_bin_ordinal, ['Less than 1 year', '1-2 years', '2-3 years', '3-5 years'][ord + 1] AS length_bin,
       q[ord + 1] AS lower_edge, q[ord + 2] AS upper_edge
FROM (SELECT c.*, e.q,
        CASE WHEN months >= q[1] AND months <= q[2] THEN 0 WHEN months > q[2] AND months <= q[3] THEN 1
             WHEN months > q[3] AND months <= q[4] THEN 2 WHEN months > q[4] AND months <= q[5] THEN 3 END AS ord
      FROM {{_cleaned_deals}} c,
           (SELECT quantile_cont(months, [0, 0.25, 0.5, 0.75, 1.0]) AS q FROM {{_cleaned_deals}} x) e) c
