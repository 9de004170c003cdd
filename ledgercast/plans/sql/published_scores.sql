-- The inserted uploads, one row per horizon.
SELECT * EXCLUDE (classes, amounts),
       CAST(generate_subscripts(classes, 1) AS INTEGER) AS horizon, unnest(classes) AS class, unnest(amounts) AS amount
FROM inserted_uploads
