SELECT response_id, row_number() OVER (PARTITION BY response_id ORDER BY zone_place, subzone_place) - 1 AS ord,
       iso_text(fetched_at) AS envelope_timestamp, zone, subzone,
       json_number(node -> 'tl_y') AS tl_y, json_number(node -> 'tl_x') AS tl_x,
       json_number(node -> 'br_y') AS br_y, json_number(node -> 'br_x') AS br_x
FROM flattened_zones
