-- uses: sound_features
SELECT feature_id, geom.kind,
       [key FOR key IN ['amenity', 'buildings', 'historic', 'leisure', 'shop', 'tourism']
            IF map_contains(tags, key)] AS poi_keys,
       tags['name'] AS poi_name
FROM sound_features
WHERE len(poi_keys) > 0
