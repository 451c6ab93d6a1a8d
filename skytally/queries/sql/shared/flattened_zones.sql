-- The boxes in the responses that are zone trees, with their places in the document.
WITH top AS (
    SELECT r.response_id, r.fetched_at, z.key AS zone, z.id AS zone_place, z.value AS node,
           coalesce(json_type(z.value -> 'subzones') = 'OBJECT', false) AS divided
    FROM (SELECT *, TRY_CAST(body AS JSON) AS parsed FROM reference_responses WHERE topic = 'zones') r,
         json_each(r.parsed) z
    WHERE json_type(r.parsed) = 'OBJECT'
)
SELECT response_id, fetched_at, zone, zone_place, s.key AS subzone, s.id AS subzone_place, s.value AS node
FROM top, json_each(top.node -> 'subzones') s
WHERE divided
UNION ALL
SELECT response_id, fetched_at, zone, zone_place, NULL, 0, node FROM top WHERE NOT divided
