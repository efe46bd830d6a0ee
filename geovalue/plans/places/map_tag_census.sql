-- uses: sound_features, poi_features
WITH tags AS (
    SELECT feature_id, unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS value
    FROM map_features
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY tag_key, value) AS uses FROM tags
)
SELECT tag_key, count(*) AS feature_count,
       count(*) FILTER (feature_id IN (SELECT feature_id FROM sound_features)) AS sound_count,
       count(*) FILTER (feature_id IN (SELECT feature_id FROM poi_features)) AS poi_total,
       count(DISTINCT value) AS value_count,
       first(value ORDER BY uses DESC, value) AS top_value
FROM counted
GROUP BY tag_key
