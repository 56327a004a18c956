SELECT row_id,
       if(incident_category IS NULL, 0,
          dense_rank() OVER (ORDER BY incident_category NULLS LAST))::INTEGER AS category_id,
       if(police_district IS NULL, 0,
          dense_rank() OVER (ORDER BY police_district NULLS LAST))::INTEGER AS district_id,
       if(analysis_neighborhood IS NULL, 0,
          dense_rank() OVER (ORDER BY analysis_neighborhood NULLS LAST))::INTEGER AS neighborhood_id,
       if(resolution IS NULL, 0,
          dense_rank() OVER (ORDER BY resolution NULLS LAST))::INTEGER AS resolution_id
FROM incidents_raw
