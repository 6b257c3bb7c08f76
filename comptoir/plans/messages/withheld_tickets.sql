SELECT ticket_id, client_id, magasin_id, date_achat,
       concat_ws(',',
           if(client_id IN (SELECT client_id FROM client), NULL, 'client'),
           if(magasin_id IN (SELECT magasin_id FROM magasin), NULL, 'store'),
           if(date_achat IS NULL, 'time', NULL),
           if(ticket_id IN (SELECT ticket_id FROM priced_lines), NULL, 'lines'),
           if(ticket_id IN (SELECT ticket_id FROM priced_lines GROUP BY ticket_id
                            HAVING abs(sum(line_amount)) >= 10000000000000000), 'total', NULL)
       ) AS reasons
FROM ticket ANTI JOIN receipt_sales USING (ticket_id)
