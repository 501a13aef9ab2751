WITH lists AS (
  SELECT config_id, tble_warehouse,
    coalesce(list_transform(string_split(staging_fields, ','), lambda x: trim(x)), []) AS s,
    coalesce(list_transform(string_split(dw_fields, ','), lambda x: trim(x)), []) AS w
  FROM configs
),
pos AS (
  SELECT config_id, tble_warehouse, s, w, unnest(range(1, greatest(len(s), len(w)) + 1)) AS position
  FROM lists
)
SELECT config_id, CAST(position AS INTEGER) AS position, s[position] AS staging_field,
  w[position] AS dw_field, tble_warehouse
FROM pos
