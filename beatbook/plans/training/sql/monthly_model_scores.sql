-- uses: stream_score_incidents
WITH guesses AS (
    SELECT period, actual_category, predicted_category
    FROM stream_score_incidents
    JOIN (SELECT min(update_id) AS update_id, strftime(min_by(exported_at, update_id), '%Y-%m') AS period
          FROM incident_updates ANTI JOIN incidents_raw USING (row_id)
          GROUP BY row_id) USING (update_id)),
classes AS (
    SELECT period, count(*) AS actual, count(*) FILTER (predicted_category = actual_category) AS hits,
           (SELECT count(*) FROM guesses o
            WHERE o.period = g.period AND o.predicted_category = g.actual_category) AS said
    FROM guesses g
    GROUP BY period, actual_category)
SELECT period, sum(actual)::BIGINT AS row_count, sum(hits) / sum(actual) AS accuracy,
       sum(2 * hits / (actual + said) * actual) / sum(actual) AS weighted_f1,
       max(actual) / sum(actual) AS majority_accuracy
FROM classes
GROUP BY period
