-- Typed staging rows: one per distinct (extract_file, line_no); empty text is
-- null; coordinates are the space-trimmed text read as decimal(18,6) when it is
-- a plain decimal number.
SELECT extract_file, line_no,
       NULLIF(id, '') AS id, NULLIF(parent_id, '') AS parent_id, NULLIF(brand, '') AS brand,
       NULLIF(brand_id, '') AS brand_id, NULLIF(top_category, '') AS top_category,
       NULLIF(sub_category, '') AS sub_category, NULLIF(category_tags, '') AS category_tags,
       NULLIF(postal_code, '') AS postal_code, NULLIF(location_name, '') AS location_name,
       CASE WHEN regexp_full_match(trim(latitude, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim(latitude, ' ') AS DECIMAL(18,6)) END AS latitude,
       CASE WHEN regexp_full_match(trim(longitude, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim(longitude, ' ') AS DECIMAL(18,6)) END AS longitude,
       NULLIF(country_code, '') AS country_code, NULLIF(city, '') AS city, NULLIF(region, '') AS region,
       NULLIF(operation_hours, '') AS operation_hours, NULLIF(geometry_type, '') AS geometry_type,
       NULLIF(polygon_wkt, '') AS polygon_wkt, extracted_at
FROM (SELECT DISTINCT * FROM place_extract)
