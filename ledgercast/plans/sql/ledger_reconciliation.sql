-- Every ledger line by month and by whether it reaches the labels.
SELECT line.ledger,
       CAST(date_trunc('month', line.bill_date) AS DATE) AS bill_month,
       CASE WHEN line.account_id IS NULL THEN 'no_account'
            WHEN line.account_id NOT IN (SELECT account_id FROM resolved_accounts) THEN 'unresolved'
            WHEN bill_no IS NULL THEN 'overwritten'
            WHEN bill_no > 11 THEN 'beyond_horizon'
            ELSE 'counted' END AS disposition,
       count(*) AS line_count,
       CAST(coalesce(sum(gain), 0) AS DECIMAL(28, 2)) AS gain_total,
       CAST(coalesce(sum(loss), 0) AS DECIMAL(28, 2)) AS loss_total
FROM ledger_lines line
LEFT JOIN labelling_bills bill
  ON bill.ledger = line.ledger AND bill.account_id = line.account_id
 AND bill.bill_date IS NOT DISTINCT FROM line.bill_date
GROUP BY 1, 2, 3
