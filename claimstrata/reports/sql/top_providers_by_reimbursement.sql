SELECT (row_number() OVER (ORDER BY total_reimbursement DESC, provider_id))::INTEGER AS rank_no, *
FROM provider_totals QUALIFY rank_no <= 10
