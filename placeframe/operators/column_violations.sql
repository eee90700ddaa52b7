-- One row per (line, column, rule) broken: required fields, widths without
-- trailing spaces, and coordinates that are not plain decimals or out of range.
WITH lines AS (SELECT DISTINCT * FROM place_extract),
rules(col, required, max_width) AS (VALUES
  ('id', true, 20), ('parent_id', false, 20), ('brand', false, 50), ('brand_id', false, 255),
  ('top_category', false, 100), ('sub_category', false, 100), ('postal_code', true, 6),
  ('location_name', false, 150), ('country_code', true, 2), ('city', true, 255),
  ('region', true, 2), ('operation_hours', false, 1000), ('geometry_type', true, 20)),
cells AS (
  SELECT extract_file, line_no, c.col AS col, c.v AS v FROM (
    SELECT extract_file, line_no, unnest([
    {'col': 'id', 'v': id},
    {'col': 'parent_id', 'v': parent_id},
    {'col': 'brand', 'v': brand},
    {'col': 'brand_id', 'v': brand_id},
    {'col': 'top_category', 'v': top_category},
    {'col': 'sub_category', 'v': sub_category},
    {'col': 'postal_code', 'v': postal_code},
    {'col': 'location_name', 'v': location_name},
    {'col': 'country_code', 'v': country_code},
    {'col': 'city', 'v': city},
    {'col': 'region', 'v': region},
    {'col': 'operation_hours', 'v': operation_hours},
    {'col': 'geometry_type', 'v': geometry_type}]) AS c
    FROM lines)),
coords AS (
  SELECT extract_file, line_no, c.col AS col, c.v AS v FROM (
    SELECT extract_file, line_no,
           unnest([{'col': 'latitude', 'v': latitude}, {'col': 'longitude', 'v': longitude}]) AS c
    FROM lines))
SELECT c.extract_file, c.line_no, c.col AS "column", 'required' AS rule
FROM cells c JOIN rules r ON c.col = r.col WHERE r.required AND (c.v IS NULL OR c.v = '')
UNION ALL
SELECT c.extract_file, c.line_no, c.col, 'width'
FROM cells c JOIN rules r ON c.col = r.col WHERE c.v <> '' AND length(rtrim(c.v, ' ')) > r.max_width
UNION ALL
SELECT extract_file, line_no, col, 'required' FROM coords WHERE v IS NULL OR v = ''
UNION ALL
SELECT extract_file, line_no, col, 'number' FROM coords
WHERE v <> '' AND NOT regexp_full_match(trim(v, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT extract_file, line_no, col, 'range' FROM coords
WHERE v <> '' AND regexp_full_match(trim(v, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
  AND abs(CAST(trim(v, ' ') AS DOUBLE)) > CASE col WHEN 'latitude' THEN 90 ELSE 180 END
