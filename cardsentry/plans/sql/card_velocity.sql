-- Each distinct payment with the number and sum of its card's payments in the 24 hours before.
WITH times AS (
    SELECT cc_num, trans_num, amt, split_part(trans_date, 'T', 1) || ' ' || trans_time AS ts_text
    FROM card_transactions
), paid AS (
    SELECT DISTINCT cc_num, trans_num,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS trans_time, amt
    FROM times
)
SELECT *, CASE WHEN cc_num IS NOT NULL AND trans_time IS NOT NULL THEN count(*) OVER before END AS n_before,
       CASE WHEN cc_num IS NOT NULL AND trans_time IS NOT NULL THEN coalesce(sum(amt) OVER before, 0) END AS amt_before
FROM paid
WINDOW before AS (PARTITION BY cc_num ORDER BY trans_time
                  RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING)
