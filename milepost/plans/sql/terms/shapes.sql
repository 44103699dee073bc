-- GeoJSON taken apart level by level. A shape is valid if no level has a fault.

CREATE VIEW shape_documents AS
SELECT shape_id, geojson_type, json(try_cast(geojson AS JSON)) AS doc
FROM segment_shapes WHERE json_valid(geojson);

CREATE VIEW shape_features AS
SELECT shape_id, generate_subscripts(features, 1) - 1 AS feature_index, unnest(features) AS feature
FROM (
    SELECT shape_id, if(geojson_type = 'Feature', [doc], doc -> '$.features[*]') AS features
    FROM shape_documents WHERE geojson_type IN ('Feature', 'FeatureCollection')
);

CREATE VIEW shape_geometries AS
SELECT shape_id, feature_index, feature -> '$.geometry' AS geom
FROM shape_features WHERE json_type(feature, '$.geometry') != 'NULL'
UNION ALL
SELECT shape_id, 0, doc
FROM shape_documents WHERE geojson_type NOT IN ('Feature', 'FeatureCollection');

CREATE VIEW shape_parts AS
SELECT shape_id, feature_index,
       unnest(if((geom ->> '$.type') = 'GeometryCollection', geom -> '$.geometries[*]', [geom])) AS part
FROM shape_geometries;

CREATE VIEW faulty_shapes AS
SELECT shape_id FROM shape_documents
WHERE if(geojson_type = 'Geometry', (doc ->> '$.type') != 'GeometryCollection',
         (doc ->> '$.type') = geojson_type) IS NOT TRUE
   OR geojson_type = 'FeatureCollection' AND json_type(doc, '$.features') IS DISTINCT FROM 'ARRAY'
UNION
SELECT shape_id FROM shape_documents, json_tree(doc) node
GROUP BY shape_id, node.parent, node.key HAVING count(*) > 1
UNION
SELECT shape_id FROM shape_features
WHERE ((feature ->> '$.type') = 'Feature'
       AND json_type(feature, '$.properties') IN ('OBJECT', 'NULL')
       AND json_type(feature, '$.geometry') IN ('OBJECT', 'NULL')
       AND coalesce(json_type(feature, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)
      ) IS NOT TRUE
UNION
SELECT shape_id FROM shape_geometries
WHERE (geom ->> '$.type') = 'GeometryCollection'
  AND json_type(geom, '$.geometries') IS DISTINCT FROM 'ARRAY'
UNION
SELECT shape_id
FROM (
    SELECT shape_id, doc FROM shape_documents
    UNION ALL SELECT shape_id, feature FROM shape_features
    UNION ALL SELECT shape_id, geom FROM shape_geometries
    UNION ALL SELECT shape_id, part FROM shape_parts
)
WHERE NOT regexp_full_match((doc -> '$.bbox')::VARCHAR, '\[(-?\d[\d.eE+-]*,){3,}-?\d[\d.eE+-]*\]')
UNION
-- With each position written as P, the nesting of a form is a regular expression.
SELECT shape_id FROM shape_parts
WHERE regexp_full_match(
    replace(regexp_replace((part -> '$.coordinates')::VARCHAR,
                           '\[(-?\d[\d.eE+-]*,)+-?\d[\d.eE+-]*\]', 'P', 'g'), ',', ''),
    CASE part ->> '$.type'
        WHEN 'Point' THEN 'P'
        WHEN 'MultiPoint' THEN '\[P*\]'
        WHEN 'LineString' THEN '\[PP+\]'
        WHEN 'MultiLineString' THEN '\[(\[PP+\])*\]'
        WHEN 'Polygon' THEN '\[(\[PPPP+\])*\]'
        WHEN 'MultiPolygon' THEN '\[(\[(\[PPPP+\])*\])*\]'
    END) IS NOT TRUE;

CREATE VIEW valid_shapes AS
SELECT s.*, doc
FROM segment_shapes s JOIN shape_documents USING (shape_id) ANTI JOIN faulty_shapes USING (shape_id);

CREATE VIEW shape_paths AS
SELECT shape_id, feature_index, part ->> '$.type' AS form,
       unnest(CASE
           WHEN form = 'Point' THEN [[try_cast(part -> '$.coordinates' AS DOUBLE[])]]
           WHEN form IN ('MultiPoint', 'LineString') THEN [try_cast(part -> '$.coordinates' AS DOUBLE[][])]
           WHEN form = 'MultiPolygon' THEN flatten(try_cast(part -> '$.coordinates' AS DOUBLE[][][][]))
           ELSE try_cast(part -> '$.coordinates' AS DOUBLE[][][])
       END) AS points
FROM shape_parts SEMI JOIN valid_shapes USING (shape_id);

CREATE VIEW shape_positions AS
SELECT shape_id, feature_index, point[1] AS lon, point[2] AS lat
FROM (SELECT shape_id, feature_index, unnest(points) AS point FROM shape_paths);
