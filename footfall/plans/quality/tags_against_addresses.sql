-- The stored tags of arrivals that differ from the tags in their addresses.
WITH arrivals AS (
    SELECT user_id, event_time, url, _processed_time,
        utm_source, utm_medium, utm_campaign, utm_content, utm_term
    FROM silver_hits
    WHERE trafic_source_id <> -1
), pieces AS (
    SELECT *, [
        piece FOR piece IN string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&')
        IF starts_with(
            translate(piece, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            tag_name || '='
        )
    ][1] AS piece
    FROM (UNPIVOT arrivals ON COLUMNS('^utm_') INTO NAME tag_name VALUE stored_value)
), spaced AS (
    SELECT *, replace(substr(piece, length(tag_name) + 2), '+', ' ') AS raw FROM pieces
), decoded AS (
    SELECT *, if(
        contains(regexp_replace(raw, '%[0-9A-Fa-f]{2}', '', 'g'), '%'),
        raw,
        coalesce(TRY(url_decode(raw)), raw)
    ) AS written
    FROM spaced
), compared AS (
    SELECT
        *,
        {{normalized_text(written)}} AS url_value,
        _processed_time = max(_processed_time) OVER (PARTITION BY user_id, event_time, url) AS newest
    FROM decoded
)
SELECT DISTINCT
    user_id, event_time, url, tag_name, stored_value, url_value,
    if(stored_value = '', 'missing', 'different') AS kind,
    bool_or(newest AND stored_value = url_value)
        OVER (PARTITION BY user_id, event_time, url, tag_name) AS corrected
FROM compared
QUALIFY url_value NOT IN ('', stored_value)
