-- The three yearly summary tables, each row with its year.
SELECT desynpuf_id, 2008::SMALLINT AS year, * EXCLUDE (desynpuf_id) FROM beneficiary_2008
UNION ALL SELECT desynpuf_id, 2009::SMALLINT, * EXCLUDE (desynpuf_id) FROM beneficiary_2009
UNION ALL SELECT desynpuf_id, 2010::SMALLINT, * EXCLUDE (desynpuf_id) FROM beneficiary_2010
