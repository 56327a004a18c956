WITH cells AS (
    FROM (SELECT row_id, latitude, longitude, police_district, analysis_neighborhood
          FROM incidents_raw WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR name IN (police_district, analysis_neighborhood))),
pairs AS NOT MATERIALIZED (
    SELECT gap.row_id, name, donor.value,
           pow(gap.latitude - donor.latitude, 2) + pow(gap.longitude - donor.longitude, 2) AS distance
    FROM cells gap JOIN cells donor USING (name)
    WHERE gap.value IS NULL AND donor.value IS NOT NULL),
guesses AS (
    SELECT row_id, name, value
    FROM pairs JOIN (SELECT row_id, name, min(distance) AS distance FROM pairs GROUP BY ALL) USING (row_id, name, distance)
    GROUP BY row_id, name, value
    QUALIFY row_number() OVER (PARTITION BY row_id, name ORDER BY count(*) DESC, value) = 1),
fills AS (
    SELECT r.row_id, median(latitude) OVER () AS latitude, median(longitude) OVER () AS longitude,
           d.value AS police_district, n.value AS analysis_neighborhood
    FROM incidents_raw r
    LEFT JOIN guesses d ON d.row_id = r.row_id AND d.name = 'police_district'
    LEFT JOIN guesses n ON n.row_id = r.row_id AND n.name = 'analysis_neighborhood')
SELECT row_id, coalesce(r.latitude, f.latitude) AS latitude, coalesce(r.longitude, f.longitude) AS longitude,
       coalesce(r.police_district, f.police_district) AS police_district,
       coalesce(r.analysis_neighborhood, f.analysis_neighborhood) AS analysis_neighborhood,
       concat_ws(',',
           if(r.analysis_neighborhood IS NULL AND f.analysis_neighborhood IS NOT NULL, 'analysis_neighborhood', NULL),
           if(r.latitude IS NULL AND f.latitude IS NOT NULL, 'latitude', NULL),
           if(r.longitude IS NULL AND f.longitude IS NOT NULL, 'longitude', NULL),
           if(r.police_district IS NULL AND f.police_district IS NOT NULL, 'police_district', NULL)) AS filled_columns
FROM incidents_raw r JOIN fills f USING (row_id)
