-- The default training and validation periods.
SELECT * FROM (VALUES
    ('train', DATE '2022-10-01', DATE '2023-03-31'),
    ('valid1', DATE '2023-10-01', DATE '2023-12-31'),
    ('valid2', DATE '2024-02-01', DATE '2024-03-31')
) AS periods (split, first_day, last_day)
