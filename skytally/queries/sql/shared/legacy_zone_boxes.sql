-- The last box of each zone name, ranked where the name first appeared.
SELECT *, min(ord) OVER (PARTITION BY zone) AS first_ord
FROM zone_boxes
QUALIFY ord = max(ord) OVER (PARTITION BY zone)
