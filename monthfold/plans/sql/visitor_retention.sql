-- Returning visitors per site, cohort and number of days since the first visit.
WITH visits AS (
    SELECT DISTINCT site, visitor_id, hit_at::DATE AS day
    FROM web_hits
    WHERE site IS NOT NULL AND visitor_id IS NOT NULL AND hit_at IS NOT NULL
),
firsts AS (
    SELECT site, visitor_id, min(day) AS first_day, date_trunc('month', min(day))::DATE AS cohort_month
    FROM visits
    GROUP BY ALL
),
cohorts AS (
    SELECT site, cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL
)
SELECT
    site,
    cohort_month,
    (day - first_day)::INT AS day_offset,
    count(*) AS active_visitors,
    cohort_size,
    count(*) / cohort_size AS retention
FROM visits
JOIN firsts USING (site, visitor_id)
JOIN cohorts USING (site, cohort_month)
GROUP BY site, cohort_month, day_offset, cohort_size
