-- However the rows arrive, the stream ends with the batch result.
SELECT * FROM resolve_order_accounts
