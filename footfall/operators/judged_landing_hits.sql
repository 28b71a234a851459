-- Landing rows, conformed and judged by the rules.
WITH conformed AS {{conformed_hits}}
SELECT * FROM {{judged_hits(conformed)}}
