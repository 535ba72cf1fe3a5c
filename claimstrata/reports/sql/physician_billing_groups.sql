WITH RECURSIVE billing AS (
    SELECT prf_physn_npi AS npi, tax_num, sum(line_nch_pmt_amt) AS paid
    FROM carrier_claim_lines WHERE npi IS NOT NULL GROUP BY ALL
), reached (npi, other) AS (
    SELECT npi, npi FROM billing
    UNION
    SELECT r.npi, b.npi FROM reached r JOIN billing a ON a.npi = r.other
        JOIN billing b USING (tax_num)
)
SELECT npi, group_id, count(*) OVER practice AS group_size,
    (sum(sum(paid)) OVER practice)::DECIMAL(18, 2) AS group_paid
FROM (SELECT npi, min(other) AS group_id FROM reached GROUP BY npi) JOIN billing USING (npi)
GROUP BY npi, group_id WINDOW practice AS (PARTITION BY group_id)
