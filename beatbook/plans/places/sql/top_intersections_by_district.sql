-- uses: located_incidents
SELECT district AS police_district, cnn,
       row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, cnn)::INTEGER AS position,
       first(intersection ORDER BY alike DESC, intersection) AS intersection, count(*) AS incident_count,
       count(*) / sum(count(*)) OVER (PARTITION BY district) AS district_share
FROM (SELECT coalesce(police_district, 'Unknown') AS district, cnn, intersection,
             count(intersection) OVER (PARTITION BY district, cnn, intersection) AS alike
      FROM located_incidents
      WHERE cnn IS NOT NULL)
GROUP BY district, cnn
QUALIFY position <= 10
