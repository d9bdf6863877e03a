-- Distance between the training rows and live traffic for each feature.
WITH sides AS (
    SELECT 1 AS trained, 0 AS live, cc_num, category, merchant, distance, amt, age FROM {job_import}
    UNION ALL
    SELECT 0, 1, cc_num, category, merchant, distance, amt, age FROM {stream_enrich}
), cells AS (
    SELECT trained, live, unnest(['cc_num', 'category', 'merchant', 'distance', 'amt', 'age']) AS feature,
           unnest([cc_num, category, merchant, NULL, NULL, NULL]) AS txt,
           unnest([NULL, NULL, NULL, distance, amt, CAST(age AS DOUBLE)]) AS num
    FROM sides
), counts AS (
    SELECT feature, txt, num, sum(trained) AS trained, sum(live) AS live FROM cells GROUP BY ALL
), known AS (
    SELECT *, trained / sum(trained) OVER (PARTITION BY feature) - live / sum(live) OVER (PARTITION BY feature) AS apart
    FROM counts WHERE txt IS NOT NULL OR num IS NOT NULL
), summed AS (
    SELECT *, sum(apart) OVER (PARTITION BY feature ORDER BY num, txt) AS up_to FROM known
), drifts AS (
    SELECT feature, CASE WHEN bool_or(txt IS NOT NULL) THEN sum(abs(apart)) / 2 ELSE max(abs(up_to)) END AS drift,
           sum(live) FILTER (trained = 0) AS n_unseen
    FROM summed GROUP BY feature
), live AS (
    SELECT feature, sum(live) AS n_live, sum(live) FILTER (txt IS NULL AND num IS NULL) AS n_null FROM counts GROUP BY feature
)
SELECT feature, CAST(n_live AS BIGINT) AS n_live, CAST(coalesce(n_null, 0) AS BIGINT) AS n_null,
       CAST(coalesce(n_unseen, 0) AS BIGINT) AS n_unseen, drift
FROM live LEFT JOIN drifts USING (feature)
