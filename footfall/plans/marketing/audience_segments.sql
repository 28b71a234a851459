-- Traffic and revenue per segment of seven dimensions.
WITH hits AS (
    SELECT
        user_id,
        is_not_bounce,
        param_price,
        CAST(
            COLUMNS('^(region_id|os|user_agent|is_mobile|mobile_phone_model|trafic_source_id)$')
            AS VARCHAR
        ),
        resolution_width || 'x' || resolution_height AS resolution
    FROM {{current_hits(silver_hits)}}
)
SELECT
    dimension,
    segment,
    count(DISTINCT user_id) AS visitors,
    count(*) AS views,
    count(*) FILTER (is_not_bounce = 0) AS bounces,
    CAST(sum(param_price) AS DECIMAL(28, 2)) AS revenue,
    count(*) / (SELECT count(*) FROM hits) AS view_share
FROM hits
UNPIVOT (segment FOR dimension IN (COLUMNS(* EXCLUDE (user_id, is_not_bounce, param_price))))
GROUP BY dimension, segment
