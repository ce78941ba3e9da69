-- Share of each first-year cohort's accounts that reached their k-th term.
WITH a AS (SELECT account_id, year(min(start_date))::INTEGER AS cohort_year, count(*) AS n FROM {{membership_terms}} t GROUP BY account_id),
k AS (SELECT cohort_year, unnest(range(1, n + 1)) AS term_number FROM a)
SELECT cohort_year, term_number::INTEGER AS term_number, count(*)::BIGINT AS accounts,
       count(*) / max(count(*)) OVER (PARTITION BY cohort_year) AS retention
FROM k GROUP BY cohort_year, term_number
