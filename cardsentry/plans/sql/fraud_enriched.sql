-- The fraud rows of the import: enriched transactions labelled 1.
SELECT * FROM (
WITH ch AS (
    SELECT cc_num, lat, long,
           CASE WHEN regexp_full_match(substr(dob, 1, 10), '\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(substr(dob, 1, 10), '%Y-%m-%d') AS DATE) END AS dob_date
    FROM cardholders
), tx AS (
    SELECT *, split_part(trans_date, 'T', 1) || ' ' || trans_time AS ts_text
    FROM card_transactions
), joined AS (
    SELECT tx.cc_num, tx.trans_num,
           CASE WHEN regexp_full_match(tx.ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(tx.ts_text, '%Y-%m-%d %H:%M:%S') END AS trans_time,
           tx.category, tx.merchant, tx.amt, tx.merch_lat, tx.merch_long, tx.is_fraud,
           ch.lat, ch.long, ch.dob_date,
           pow(sin(radians(tx.merch_lat - ch.lat) / 2), 2)
             + cos(radians(ch.lat)) * cos(radians(tx.merch_lat))
               * pow(sin(radians(tx.merch_long - ch.long) / 2), 2) AS h0
    FROM tx JOIN ch ON tx.cc_num = ch.cc_num
)
SELECT cc_num, trans_num, trans_time, category, merchant, amt, merch_lat, merch_long,
       round(6371.0 * 2 * atan2(sqrt(CASE WHEN h0 > 1 THEN 1.0 ELSE h0 END),
                                sqrt(1 - CASE WHEN h0 > 1 THEN 1.0 ELSE h0 END)), 2) AS distance,
       CAST(trunc(date_diff('day', dob_date, DATE '2024-07-01') / 365) AS INTEGER) AS age,
       is_fraud
FROM joined
) WHERE is_fraud = 1
