-- However the rows arrive, the stream ends where the batch load does.
SELECT * FROM silver_prescriptions
