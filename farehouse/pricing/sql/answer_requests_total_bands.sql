-- The Production model's class for every complete record, with its range of total amounts.
SELECT request_id, position, prediction, class_name, band_text
FROM scored_records
JOIN band_wording ON label = prediction
LEFT JOIN total_amount_bands ON fare_label = prediction
WHERE model_alias = 'Production'
