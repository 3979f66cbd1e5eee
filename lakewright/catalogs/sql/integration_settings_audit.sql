-- The status of each integration, property and volume, by the first rule that applies.
WITH graded AS (
    SELECT *,
           CASE kind
               WHEN 'integration' THEN CASE
                   WHEN flag = 'false' THEN ['FAIL', 'The integration is switched off']
                   WHEN setting_value <> 'ICEBERG_REST' THEN ['WARN', 'It is not a REST catalog integration'] END
               WHEN 'property' THEN CASE
                   WHEN setting_name = 'ENABLED' AND setting_value = 'false'
                       THEN ['FAIL', 'The integration is switched off']
                   WHEN setting_name = 'CATALOG_SOURCE' AND setting_value <> 'ICEBERG_REST'
                       THEN ['FAIL', 'The source is not a REST catalog']
                   WHEN setting_name = 'REST_AUTHENTICATION' AND setting_value LIKE '%BEARER%'
                       THEN ['WARN', 'A bearer token will expire']
                   WHEN setting_name = 'REST_CONFIG' AND setting_value NOT LIKE '%unity-catalog/iceberg-rest%'
                       THEN ['FAIL', 'The URI lacks unity-catalog/iceberg-rest'] END
               WHEN 'volume' THEN CASE WHEN flag = 'false' THEN ['WARN', 'Nothing can be written to the volume'] END
           END AS grade
    FROM catalog_settings
    WHERE kind IN ('integration', 'property', 'volume')
)
SELECT setting_id, catalog_name, kind, setting_name, coalesce(grade[1], 'PASS') AS status, grade[2] AS reason
FROM graded
