WITH RECURSIVE links AS (
    SELECT DISTINCT a.incident_number AS a, b.incident_number AS b
    FROM incidents_raw a JOIN incidents_raw b USING (cad_number)
    WHERE a.incident_number <> b.incident_number),
cases AS (SELECT incident_number, count(*) AS size FROM incidents_raw WHERE incident_number IS NOT NULL GROUP BY ALL),
reached(origin, incident_number) AS (
    SELECT incident_number, incident_number FROM cases ANTI JOIN links ON a = incident_number AND b < a
    UNION
    SELECT origin, b FROM reached JOIN links ON a = incident_number AND b > origin)
SELECT incident_number, group_id, count(*) OVER (PARTITION BY group_id) AS group_cases,
       sum(size) OVER (PARTITION BY group_id)::BIGINT AS group_rows
FROM cases JOIN (SELECT incident_number, min(origin) AS group_id FROM reached GROUP BY ALL) USING (incident_number)
