WITH members AS (
    SELECT client_id, date_inscription, date_trunc('month', date_inscription)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM client
)
SELECT cohort_month, date_diff('month', cohort_month, date_achat::DATE)::INT AS months_since,
       cohort_size, count(DISTINCT client_id) AS buyers, buyers / cohort_size AS retention,
       coalesce(sum(montant_total), 0) AS revenue
FROM members JOIN vente USING (client_id)
WHERE date_achat >= date_inscription
GROUP BY cohort_month, months_since, cohort_size
