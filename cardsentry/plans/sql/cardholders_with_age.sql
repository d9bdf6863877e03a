-- Every cardholder with the date written in dob and age in whole 365-day
-- years as of 2024-07-01.
WITH d AS (
    SELECT cc_num,
           CASE WHEN regexp_full_match(substr(dob, 1, 10), '\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(substr(dob, 1, 10), '%Y-%m-%d') AS DATE) END AS dob_date
    FROM cardholders
)
SELECT cc_num, dob_date,
       CAST(trunc(date_diff('day', dob_date, DATE '2024-07-01') / 365) AS INTEGER) AS age
FROM d
