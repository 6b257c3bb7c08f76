WITH feeds(table_name, checked, rule_names) AS (
    SELECT 'vente', count(*), [
        'client', 'store', 'time', 'payment', 'line_count', 'product', 'repeated_product',
        'quantity', 'price', 'total'
    ]
    FROM vente
    UNION ALL
    SELECT 'releve_stock', count(DISTINCT reading_id),
           ['device', 'time', 'product', 'store', 'level']
    FROM releve_stock
    UNION ALL
    SELECT 'frequentation', count(DISTINCT reading_id), ['device', 'time', 'head_count']
    FROM frequentation
), broken(table_name, event_id, rule_name) AS (
    SELECT 'vente', * FROM sale_violations UNION ALL SELECT * FROM reading_violations
)
SELECT table_name, rule_name, checked, count(event_id) AS failures,
       failures / nullif(checked, 0) AS share
FROM (SELECT table_name, checked, unnest(rule_names) AS rule_name FROM feeds)
LEFT JOIN broken USING (table_name, rule_name)
GROUP BY table_name, rule_name, checked
