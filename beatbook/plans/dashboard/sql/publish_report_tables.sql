-- uses: top_categories_share, incidents_by_hour, incidents_by_weekday, incidents_by_district, monthly_trend
-- uses: resolution_rate, top_neighborhoods, hour_weekday_counts, summary_stats
-- uses: model_metrics_table, decoded_predictions
WITH newest AS (SELECT run_id FROM model_runs WHERE finished_at IS NOT NULL ORDER BY finished_at DESC, run_id DESC LIMIT 1)
SELECT table_name, if(row_count > 0, 'written', 'skipped') AS status, row_count, incident_total::BIGINT AS incident_total
FROM (SELECT 'dataset_features', 8, NULL
      UNION ALL SELECT 'insight1_top_categories', count(*), sum(incident_count) FROM top_categories_share
      UNION ALL SELECT 'insight2_by_hour', count(*), sum(incident_count) FROM incidents_by_hour
      UNION ALL SELECT 'insight3_by_day_of_week', count(*), sum(incident_count) FROM incidents_by_weekday
      UNION ALL SELECT 'insight4_by_district', count(*), sum(incident_count) FROM incidents_by_district
      UNION ALL SELECT 'insight5_monthly_trend', count(*), sum(incident_count) FROM monthly_trend
      UNION ALL SELECT 'insight6_resolution_rate', count(*), NULL FROM resolution_rate
      UNION ALL SELECT 'insight7_top_neighborhoods', count(*), sum(incident_count) FROM top_neighborhoods
      UNION ALL SELECT 'insight8_hour_day_heatmap', count(*), sum(incident_count) FROM hour_weekday_counts
      UNION ALL SELECT 'summary_stats', count(*), NULL FROM summary_stats
      UNION ALL SELECT 'ml_metrics', count(*), NULL FROM model_metrics_table JOIN newest USING (run_id)
      UNION ALL SELECT 'ml_predictions', count(*), NULL FROM decoded_predictions JOIN newest USING (run_id)
     ) published(table_name, row_count, incident_total)
