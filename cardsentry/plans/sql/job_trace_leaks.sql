-- Merchants by the cards that paid there within 30 days before their first fraud.
WITH payments AS (
    SELECT cc_num, merchant, trans_time, coalesce(max(is_fraud) = 1, false) AS fraud
    FROM {job_apply_reports}
    GROUP BY cc_num, trans_num, trans_time, category, merchant, amt, merch_lat, merch_long
), frauds AS (
    SELECT cc_num, min(trans_time) AS first_fraud FROM payments WHERE fraud GROUP BY cc_num
), visits AS (
    SELECT merchant, p.cc_num, f.cc_num IS NULL AS open,
           coalesce(trans_time < first_fraud AND first_fraud - trans_time <= INTERVAL 30 DAY, false) AS hit
    FROM payments p LEFT JOIN frauds f ON p.cc_num = f.cc_num
    WHERE NOT fraud AND trans_time IS NOT NULL AND merchant IS NOT NULL
), merchants AS (
    SELECT merchant, count(DISTINCT cc_num) AS n_cards, count(DISTINCT cc_num) FILTER (hit) AS n_hit,
           count(DISTINCT cc_num) FILTER (open) AS n_open
    FROM visits GROUP BY merchant
)
SELECT *, (n_hit / nullif(n_cards, 0)) / nullif(sum(n_hit) OVER () / sum(n_cards) OVER (), 0) AS lift
FROM merchants
