-- uses: project_postcodes
SELECT postcode_id, step::INTEGER AS vertex_index,
       x + 1000 * cos(radians(5.625 * step)) AS x, y - 1000 * sin(radians(5.625 * step)) AS y
FROM project_postcodes, range(65) steps(step)
WHERE project_postcodes.x IS NOT NULL
