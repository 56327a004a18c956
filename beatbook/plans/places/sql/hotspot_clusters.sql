-- uses: hotspot_grid
WITH RECURSIVE dense AS (
    SELECT cell_y, cell_x, incident_count FROM hotspot_grid QUALIFY incident_count >= avg(incident_count) OVER ()),
reached(hotspot_y, hotspot_x, cell_y, cell_x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM dense
    UNION
    SELECT hotspot_y, hotspot_x, d.cell_y, d.cell_x
    FROM reached r JOIN dense d ON abs(r.cell_y - d.cell_y) <= 1 AND abs(r.cell_x - d.cell_x) <= 1)
SELECT *, count(*) OVER hotspot AS hotspot_cells, (sum(incident_count) OVER hotspot)::BIGINT AS hotspot_incidents
FROM (SELECT * FROM dense JOIN reached USING (cell_y, cell_x)
      QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY hotspot_y, hotspot_x) = 1)
WINDOW hotspot AS (PARTITION BY hotspot_y, hotspot_x)
