WITH totals AS (
    SELECT time_bucket(INTERVAL 6 HOUR, date_achat) - to_hours(6 * back) AS window_start,
           produit_id, sum(quantite)::BIGINT AS units
    FROM sale_lines, range(4) windows(back)
    WHERE received_at BETWEEN date_achat AND date_achat + INTERVAL 10 MINUTE
      AND produit_id IS NOT NULL AND quantite > 0
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY units DESC, produit_id)::INT
           AS rank_no,
       produit_id, units
FROM totals
QUALIFY rank_no <= 10
