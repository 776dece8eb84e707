-- The served class of every complete record against its class under each other model.
SELECT other.model_version,
    served.prediction AS production_class,
    other.prediction AS version_class,
    count(*) AS record_count,
    count(*) / sum(count(*)) OVER (PARTITION BY other.model_version) AS record_share,
    count(DISTINCT request_id) AS request_count
FROM scored_records AS served JOIN scored_records AS other USING (request_id, position)
WHERE served.model_alias = 'Production' AND other.model_alias <> 'Production'
    AND served.prediction IS NOT NULL
GROUP BY other.model_version, production_class, version_class
