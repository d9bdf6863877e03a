-- Rows per outcome of an import over the join of transactions to cardholders.
WITH listings AS (
    SELECT cc_num, count(*) AS n FROM cardholders GROUP BY cc_num
), t AS (
    SELECT t.is_fraud, coalesce(l.n, 0) AS n
    FROM card_transactions t LEFT JOIN listings l ON t.cc_num = l.cc_num
)
SELECT 'fraud' AS outcome, CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN n ELSE 0 END), 0) AS BIGINT) AS rows FROM t
UNION ALL
SELECT 'non_fraud', CAST(coalesce(sum(CASE WHEN is_fraud = 0 THEN n ELSE 0 END), 0) AS BIGINT) FROM t
UNION ALL
SELECT 'unlabelled', CAST(coalesce(sum(CASE WHEN is_fraud IS NULL OR is_fraud NOT IN (0, 1) THEN n ELSE 0 END), 0) AS BIGINT) FROM t
UNION ALL
SELECT 'no_cardholder', CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) FROM t
