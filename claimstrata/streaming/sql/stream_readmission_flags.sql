-- However the rows arrive, the stream ends where the batch report does.
SELECT * FROM readmission_stays
