-- The sent domains that are not the host of their address.
WITH addresses AS (
    SELECT 'url' AS field, url AS address, url_domain AS sent_domain FROM bronze_hits
    UNION ALL
    SELECT 'referer', referer, referer_domain FROM bronze_hits
), hosts AS (
    SELECT *, {{url_host(address)}} AS derived_domain FROM addresses
)
SELECT field, sent_domain, derived_domain, count(*) AS row_count, min(address) AS example_address
FROM hosts
WHERE sent_domain <> derived_domain
GROUP BY ALL
