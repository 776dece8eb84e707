-- The Production model's text for each class.
WITH served AS (
    SELECT unnest([0, 1, 2]) AS label, [p_min, p33, p66, p_max] AS edges
    FROM pricing_models
    WHERE model_alias = 'Production'
)
SELECT label AS prediction, printf(pattern, edges[label + 1], edges[label + 2]) AS band_text
FROM served JOIN band_wording USING (label)
