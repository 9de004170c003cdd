-- The horizons: risk is measured after this many bills.
SELECT CAST(range AS INTEGER) AS horizon FROM range(1, 12)
