-- uses: located_incidents
SELECT rolled_up::INTEGER AS rolled_up,
       if(rolled_up & 4 > 0, 'ALL', incident_year::VARCHAR) AS incident_year,
       if(rolled_up & 2 > 0, 'ALL', coalesce(police_district, 'Unknown')) AS police_district,
       if(rolled_up & 1 > 0, 'ALL', incident_category) AS incident_category,
       count(*) AS incident_count, count(DISTINCT incident_number) AS case_count,
       count(nullif(resolution, 'Open or Active')) AS resolved_count
FROM (SELECT *, unnest(range(8)) AS rolled_up FROM located_incidents)
GROUP BY 1, 2, 3, 4
