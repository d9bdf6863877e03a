-- Frequency-ordered dictionaries of the six model columns over the import's
-- rows (labels 0 and 1), numbers indexed by their text.
WITH ch AS (
    SELECT cc_num, lat, long,
           CASE WHEN regexp_full_match(substr(dob, 1, 10), '\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(substr(dob, 1, 10), '%Y-%m-%d') AS DATE) END AS dob_date
    FROM cardholders
), joined AS (
    SELECT t.cc_num, t.category, t.merchant, t.amt,
           pow(sin(radians(t.merch_lat - ch.lat) / 2), 2)
             + cos(radians(ch.lat)) * cos(radians(t.merch_lat))
               * pow(sin(radians(t.merch_long - ch.long) / 2), 2) AS h0,
           ch.dob_date
    FROM card_transactions t JOIN ch ON t.cc_num = ch.cc_num
    WHERE t.is_fraud IN (0, 1)
), rows AS (
    SELECT cc_num, category, merchant, amt,
           round(6371.0 * 2 * atan2(sqrt(CASE WHEN h0 > 1 THEN 1.0 ELSE h0 END),
                                    sqrt(1 - CASE WHEN h0 > 1 THEN 1.0 ELSE h0 END)), 2) AS distance,
           CAST(trunc(date_diff('day', dob_date, DATE '2024-07-01') / 365) AS INTEGER) AS age
    FROM joined
), pairs AS (
    SELECT 'cc_num' AS "column", cc_num AS value FROM rows
    UNION ALL SELECT 'category', category FROM rows
    UNION ALL SELECT 'merchant', merchant FROM rows
    UNION ALL SELECT 'distance', CAST(distance AS VARCHAR) FROM rows
    UNION ALL SELECT 'amt', CAST(amt AS VARCHAR) FROM rows
    UNION ALL SELECT 'age', CAST(age AS VARCHAR) FROM rows
), counted AS (
    SELECT "column", value, count(*) AS n FROM pairs WHERE value IS NOT NULL GROUP BY ALL
)
SELECT "column", value, CAST(n AS BIGINT) AS "count",
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE "C") - 1 AS INTEGER) AS "index"
FROM counted
