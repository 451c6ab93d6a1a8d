WITH keyed AS (
    SELECT topic, published_at, msg_offset,
           data ->> (CASE topic WHEN 'airlines' THEN 'icao' WHEN 'airports' THEN 'iata' ELSE 'zone' END) AS code,
           CASE WHEN known(code) IS NOT NULL THEN [code, CASE WHEN topic = 'zones' THEN data ->> 'subzone' END] END AS entry
    FROM dimension_envelopes
    WHERE topic IN ('airlines', 'airports', 'zones')
), listed AS (
    SELECT topic, published_at, entry, min(msg_offset) AS place
    FROM keyed
    WHERE published_at IS NOT NULL AND entry IS NOT NULL
    GROUP BY ALL
), publications AS (
    SELECT topic, published_at, count(*) AS messages, count(DISTINCT entry) AS entries,
           lag(published_at) OVER w AS earlier_at, lag(count(DISTINCT entry)) OVER w AS earlier_entries,
           lead(min(msg_offset)) OVER w AS next_offset
    FROM keyed
    WHERE published_at IS NOT NULL
    GROUP BY topic, published_at
    WINDOW w AS (PARTITION BY topic ORDER BY published_at)
), reaches AS (
    SELECT p.*,
           (SELECT max(place) FROM listed WHERE topic = p.topic AND published_at = p.published_at) AS last_place,
           (SELECT max(e.place) FROM listed e JOIN listed o USING (topic, entry)
            WHERE e.topic = p.topic AND e.published_at = p.earlier_at AND o.published_at = p.published_at) AS reached
    FROM publications p
)
SELECT topic, published_at, messages, entries, missing_tail,
       coalesce(missing_tail - damaged > 0.1 * earlier_entries, false) AS cut_short
FROM (
    SELECT p.*,
           (SELECT count(*) FROM (SELECT *, max(published_at) OVER (PARTITION BY topic, entry) AS last_at FROM listed) e
            WHERE e.topic = p.topic AND e.published_at = p.earlier_at AND coalesce(e.place > p.reached, true)
              AND (p.next_offset IS NULL OR e.last_at > p.published_at)) AS missing_tail,
           (SELECT count(*) FROM keyed k
            WHERE k.topic = p.topic AND (k.published_at IS NULL OR k.entry IS NULL)
              AND k.msg_offset > p.last_place AND coalesce(k.msg_offset < p.next_offset, true)) AS damaged
    FROM reaches p
)
