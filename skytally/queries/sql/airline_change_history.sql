WITH publications AS (
    SELECT msg_offset, published_at, icao, known(name) AS name, known(code) AS code
    FROM (
        SELECT msg_offset, published_at, data ->> 'icao' AS icao, data ->> 'name' AS name, data ->> 'code' AS code
        FROM dimension_envelopes
        WHERE topic = 'airlines' AND published_at IS NOT NULL
    )
    WHERE known(icao) IS NOT NULL
), starts AS (
    SELECT *
    FROM publications
    WINDOW w AS (PARTITION BY icao ORDER BY published_at, msg_offset)
    QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR code IS DISTINCT FROM lag(code) OVER w
)
SELECT icao, CAST(row_number() OVER v AS INTEGER) AS version, name, code,
       published_at AS valid_from, lead(published_at) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY icao ORDER BY published_at, msg_offset)
