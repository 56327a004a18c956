-- uses: model_titles
WITH entries AS (
    SELECT run_id, unnest(json_keys(document)) AS family, document
    FROM (SELECT run_id, try_cast(metrics_json AS JSON) AS document FROM model_runs)),
numbers AS (
    SELECT run_id, title,
           [if(json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(v AS DOUBLE), NULL)
            FOR v IN [json_extract(document, '$.' || family || '.accuracy'),
                      json_extract(document, '$.' || family || '.weighted_f1'),
                      json_extract(document, '$.config.top_n_categories'),
                      json_extract(document, '$.config.cv_folds')]] AS n
    FROM entries JOIN model_titles USING (family)
    WHERE json_type(document, '/' || family) = 'OBJECT')
SELECT run_id, title AS model, round(n[1], 4) AS accuracy, round(n[2], 4) AS weighted_f1,
       if(n[3] % 1 = 0, try_cast(n[3] AS INTEGER), NULL) AS top_n_categories,
       if(n[4] % 1 = 0, try_cast(n[4] AS INTEGER), NULL) AS cv_folds
FROM numbers
