-- One bill per ledger, account and date.
SELECT ledger, account_id, bill_date,
       count(*) AS line_count,
       CAST(abs(sum(gain)) AS DECIMAL(28, 2)) AS gains,
       CAST(abs(sum(loss)) AS DECIMAL(28, 2)) AS losses,
       CAST(abs(sum(gain)) - abs(sum(loss)) AS DECIMAL(28, 2)) AS net
FROM ledger_lines
WHERE account_id IS NOT NULL
GROUP BY ALL
