-- Layer counts with the figures that follow from them.
SELECT
    *,
    b_rows - s_rows - d_rows AS dropped_duplicates,
    round_even(s_rows * 100 / nullif(b_rows, 0) * 100, 0) / 100 AS valid_percent,
    round_even(d_rows * 100 / nullif(b_rows, 0) * 100, 0) / 100 AS invalid_percent
FROM $input
