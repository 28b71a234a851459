-- Bronze with unsigned ids and the traffic source wrapped into a byte.
SELECT
    * REPLACE (
        {{unsigned_id(watch_id)}} AS watch_id,
        {{unsigned_id(user_id)}} AS user_id,
        CAST(xor(trafic_source_id & 255, 128) - 128 AS TINYINT) AS trafic_source_id
    ),
    bronze_hits.trafic_source_id AS trafic_source_sent
FROM bronze_hits
