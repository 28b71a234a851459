-- Each visitor id with the least id and the size of its group.
WITH RECURSIVE ordering AS (
    SELECT * FROM silver_hits WHERE param_order_id NOT IN ('', '0')
), links(one, other) AS (
    SELECT a.user_id, b.user_id FROM silver_hits AS a JOIN silver_hits AS b USING (watch_id)
    UNION
    SELECT a.user_id, b.user_id FROM ordering AS a JOIN ordering AS b USING (param_order_id)
), connected(user_id, member) AS (
    SELECT * FROM links
    UNION
    SELECT user_id, other FROM connected JOIN links ON one = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM connected GROUP BY user_id
