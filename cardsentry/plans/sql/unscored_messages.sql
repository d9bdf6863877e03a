-- Messages that yield no enriched row, with the first reason that applies.
WITH raw AS (
    SELECT "partition", "offset", value IS NULL AS no_value,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
    FROM transaction_messages
), obj AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object FROM raw
), fields AS (
    SELECT "partition", "offset", no_value, is_object,
           CASE WHEN is_object THEN json_extract_string(txt, '$.cc_num') END AS cc_num,
           CASE WHEN is_object THEN json_extract_string(txt, '$.trans_num') END AS trans_num,
           CASE WHEN is_object THEN json_extract_string(txt, '$.trans_time') END AS tt,
           CASE WHEN is_object THEN json_extract_string(txt, '$.trans_date') END AS td,
           CASE WHEN is_object THEN json_extract_string(txt, '$.category') END AS category,
           CASE WHEN is_object THEN json_extract_string(txt, '$.merchant') END AS merchant,
           CASE WHEN is_object THEN json_extract_string(txt, '$.amt') END AS amt_text,
           CASE WHEN is_object THEN json_extract_string(txt, '$.merch_lat') END AS lat_text,
           CASE WHEN is_object THEN json_extract_string(txt, '$.merch_long') END AS long_text
    FROM obj
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(tt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                     THEN regexp_replace(tt, '\.\d+$', '')
                WHEN regexp_full_match(tt, '\d{2}:\d{2}:\d{2}(\.\d+)?')
                     THEN split_part(td, 'T', 1) || ' ' || regexp_replace(tt, '\.\d+$', '') END AS ts_text
    FROM fields
), decoded AS (
    SELECT "partition", "offset", no_value, is_object, cc_num, trans_num,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS trans_time,
           category, merchant,
           TRY_CAST(amt_text AS DOUBLE) AS amt,
           TRY_CAST(lat_text AS DOUBLE) AS merch_lat,
           TRY_CAST(long_text AS DOUBLE) AS merch_long
    FROM timed
)
, known AS (SELECT DISTINCT cc_num FROM cardholders)
SELECT d."partition", d."offset",
       CASE WHEN d.no_value THEN 'no_value'
            WHEN NOT d.is_object THEN 'bad_json'
            ELSE 'no_card' END AS reason
FROM decoded d LEFT JOIN known k ON d.cc_num = k.cc_num
WHERE d.no_value OR NOT d.is_object OR k.cc_num IS NULL
