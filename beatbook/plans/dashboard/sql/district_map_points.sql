-- uses: incidents_by_district
SELECT police_district AS district, latitude AS lat, longitude AS lon, incident_count AS size, true AS from_lookup
FROM incidents_by_district JOIN district_centroids USING (police_district)
UNION ALL
SELECT police_district, avg_lat, avg_lon, incident_count, false
FROM incidents_by_district ANTI JOIN district_centroids USING (police_district)
