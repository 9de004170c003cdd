-- However the orders arrive, the stream ends with the batch result.
SELECT * FROM fit_category_encodings
