-- uses: top_categories_share, incidents_by_hour, incidents_by_weekday, incidents_by_district, monthly_trend
-- uses: resolution_rate, top_neighborhoods, hour_weekday_counts, summary_stats
SELECT 'insight1_top_categories' AS report, incident_category AS row_key, measure, value::DOUBLE AS value
FROM top_categories_share UNPIVOT (value FOR measure IN (incident_count, pct))
UNION ALL
SELECT 'insight2_by_hour', hour_of_day::VARCHAR, measure, value::DOUBLE
FROM incidents_by_hour UNPIVOT (value FOR measure IN (incident_count))
UNION ALL
SELECT 'insight3_by_day_of_week', incident_day_of_week, measure, value::DOUBLE
FROM incidents_by_weekday UNPIVOT (value FOR measure IN (incident_count))
UNION ALL
SELECT 'insight4_by_district', police_district, measure, value::DOUBLE
FROM incidents_by_district UNPIVOT (value FOR measure IN (incident_count, avg_lat, avg_lon))
UNION ALL
SELECT 'insight5_monthly_trend', incident_year || '|' || month, measure, value::DOUBLE
FROM monthly_trend UNPIVOT (value FOR measure IN (incident_count))
UNION ALL
SELECT 'insight6_resolution_rate', incident_category, measure, value::DOUBLE
FROM resolution_rate UNPIVOT (value FOR measure IN (total, resolved, resolution_rate_pct))
UNION ALL
SELECT 'insight7_top_neighborhoods', neighborhood, measure, value::DOUBLE
FROM top_neighborhoods UNPIVOT (value FOR measure IN (incident_count))
UNION ALL
SELECT 'insight8_hour_day_heatmap', hour_of_day || '|' || incident_day_of_week, measure, value::DOUBLE
FROM hour_weekday_counts UNPIVOT (value FOR measure IN (incident_count))
UNION ALL
SELECT 'summary_stats', 'all', measure, value::DOUBLE
FROM summary_stats UNPIVOT (value FOR measure IN (total_incidents, distinct_categories, distinct_districts))
