-- Every valid trip under the Production model.
SELECT trip_id, pickup_datetime, model_version, fare_label, prediction, band_text
FROM scored_trips LEFT JOIN served_band_texts USING (prediction)
WHERE model_alias = 'Production'
