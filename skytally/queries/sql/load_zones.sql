SELECT msg_offset AS ord, data ->> 'zone' AS zone, data ->> 'subzone' AS subzone,
       json_number(data -> 'tl_y') AS tl_y, json_number(data -> 'tl_x') AS tl_x,
       json_number(data -> 'br_y') AS br_y, json_number(data -> 'br_x') AS br_x
FROM dimension_envelopes
WHERE topic = 'zones'
