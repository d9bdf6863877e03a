-- The import's rows, labelled as the latest counting report on each payment says.
SELECT r.* REPLACE (coalesce(d.outcome, r.is_fraud) AS is_fraud)
FROM {job_import} r
LEFT JOIN (
    SELECT trans_num, arg_max(is_fraud, report_no) AS outcome
    FROM fraud_reports
    WHERE trans_num IS NOT NULL AND is_fraud IN (0, 1)
    GROUP BY trans_num
) d ON r.trans_num = d.trans_num
