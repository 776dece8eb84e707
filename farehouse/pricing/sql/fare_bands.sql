-- Three ranges of the fare per mile.
WITH ranges AS (
    SELECT unnest([0, 1, 2]) AS label, edges,
        [round(round(edge::VARCHAR::DECIMAL(38, 18), 6), 2)::DOUBLE FOR edge IN edges] AS shown
    FROM (SELECT quantile_cont(fare_per_mile, [0.01, 0.33, 0.66, 0.99]) AS edges FROM model_rows)
    WHERE edges IS NOT NULL
)
SELECT label AS fare_label, edges[label + 1] AS lower_edge, edges[label + 2] AS upper_edge,
    printf(pattern, shown[label + 1], shown[label + 2]) AS band_text
FROM ranges JOIN band_wording USING (label)
