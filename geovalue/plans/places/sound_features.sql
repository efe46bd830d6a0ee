-- The map features with a known kind, a path, no empty path and only valid vertices.
SELECT * FROM map_features
WHERE geom.kind IN ('point', 'line', 'polygon')
  AND len(geom.paths) > 0
  AND len([p FOR p IN geom.paths IF len(p) > 0]) = len(geom.paths)
  AND len([v FOR v IN flatten(geom.paths) IF abs(v.x) <= 180 AND abs(v.y) <= 90])
      = len(flatten(geom.paths))
