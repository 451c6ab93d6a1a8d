SELECT ord, zone, subzone,
       as_number(tl_y) AS tl_y, as_number(tl_x) AS tl_x, as_number(br_y) AS br_y, as_number(br_x) AS br_x
FROM zones
