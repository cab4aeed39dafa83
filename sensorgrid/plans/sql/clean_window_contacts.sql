-- uses: unfilled_series
WITH usual AS (
    SELECT series, value AS most_frequent FROM unfilled_series WHERE bron = 'ramen' AND value IS NOT NULL
    GROUP BY series, value QUALIFY row_number() OVER (PARTITION BY series ORDER BY count(*) DESC, value) = 1
)
SELECT series AS room, ts, coalesce(value, most_frequent) AS ramen_raamopen
FROM unfilled_series LEFT JOIN usual USING (series) WHERE bron = 'ramen'
