-- The rows of each waiting file that break each rule.
SELECT
    file_name,
    rule_name,
    count(*) AS row_count,
    count(*) FILTER (list_contains(broken, rule_name)) AS broken_rows,
    count(*) FILTER (broken = [rule_name]) AS sole_rows
FROM {{judged_landing_hits}}, unnest([
    'robot', 'region', 'user', 'watch', 'epoch', 'url',
    'traffic_source', 'bounce_flag', 'price', 'order', 'device', 'resolution'
]) AS rules(rule_name)
GROUP BY file_name, rule_name
