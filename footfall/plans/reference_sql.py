"""Independent SQL statements of what the analyses return, for DuckDB.

Each constant is a complete DuckDB query over views named after the raw tables
(``checkins``, ``osm_polygons``, ``friends``).  They restate the analyses in plain SQL,
with containment tested edge by edge on unnested rings instead of the grid join, so
the test suite can compare the Spark jobs with a second, differently built answer.
"""

# One row per event: its earliest delivery, ties broken by content.
_EVENTS = """
WITH ev AS MATERIALIZED (
  SELECT checkin_id, uid, poi, date, time, geom FROM (
    SELECT *, row_number() OVER (
      PARTITION BY checkin_id
      ORDER BY received_at NULLS LAST, uid NULLS LAST, poi NULLS LAST, date NULLS LAST,
               time NULLS LAST, geom.x NULLS LAST, geom.y NULLS LAST) AS rn
    FROM checkins)
  WHERE rn = 1)"""

# Every (event, polygon row) containment pair.  Polygon rows are numbered so that
# duplicated rows stay distinct.
_EVENTS_AND_MATCHES = _EVENTS + """,
pg AS MATERIALIZED (
  SELECT row_number() OVER () AS prow, osm_id, tags,
         tags['building'] AS building, tags['amenity'] AS amenity,
         coalesce(map_contains(tags, 'building'), false) AS has_building,
         coalesce(map_contains(tags, 'amenity'), false) AS has_amenity,
         list_transform(way, lambda p: list_transform(p, lambda r: list_transform(r, lambda v:
           {'x': degrees(v.x / 6378137), 'y': degrees(2 * atan(exp(v.y / 6378137)) - pi() / 2)}))) AS way
  FROM osm_polygons),
parts AS (SELECT prow, unnest(way) AS part, generate_subscripts(way, 1) AS pi FROM pg WHERE way IS NOT NULL),
rings AS (SELECT prow, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM parts),
edges AS (
  SELECT prow, pi, ri, ring[i].x AS a_x, ring[i].y AS a_y, ring[i + 1].x AS b_x, ring[i + 1].y AS b_y
  FROM (SELECT prow, pi, ri, ring, unnest(range(1, len(ring))) AS i FROM rings)),
boxes AS (
  SELECT prow, min(v.x) AS x0, max(v.x) AS x1, min(v.y) AS y0, max(v.y) AS y1
  FROM (SELECT prow, unnest(flatten(flatten(way))) AS v FROM pg WHERE way IS NOT NULL)
  GROUP BY prow),
cand AS (
  SELECT e.checkin_id, b.prow, e.geom.x AS px, e.geom.y AS py
  FROM ev e JOIN boxes b
    ON e.geom.x BETWEEN b.x0 AND b.x1 AND e.geom.y BETWEEN b.y0 AND b.y1
  WHERE e.geom.x IS NOT NULL AND e.geom.y IS NOT NULL),
codes AS (
  SELECT checkin_id, prow, pi, ri,
    CASE WHEN c = 0 AND px BETWEEN least(a_x, b_x) AND greatest(a_x, b_x)
              AND py BETWEEN least(a_y, b_y) AND greatest(a_y, b_y) THEN 2
         WHEN ((a_y > py) <> (b_y > py)) AND ((c > 0) = (b_y > a_y)) THEN 1
         ELSE 0 END AS code
  FROM (SELECT cand.*, edges.pi, edges.ri, a_x, a_y, b_x, b_y,
               (b_x - a_x) * (py - a_y) - (b_y - a_y) * (px - a_x) AS c
        FROM cand JOIN edges USING (prow))),
ring_state AS (
  SELECT checkin_id, prow, pi, ri, bool_or(code = 2) AS on_ring,
         sum(CASE WHEN code = 1 THEN 1 ELSE 0 END) AS n
  FROM codes GROUP BY ALL),
matches AS (
  SELECT DISTINCT checkin_id, prow FROM (
    SELECT checkin_id, prow, pi FROM ring_state GROUP BY checkin_id, prow, pi
    HAVING bool_or(ri = 1 AND (on_ring OR n % 2 = 1))
       AND NOT bool_or(ri > 1 AND NOT on_ring AND n % 2 = 1)))
"""

CHECKIN_POLYGON_MATCHES = _EVENTS_AND_MATCHES + """
SELECT m.checkin_id, pg.osm_id FROM matches m JOIN pg USING (prow)
"""

_WINNER = """,
amenity_groups AS (
  SELECT pg.amenity, pg.way, count(pg.building) AS number_of_checkins, min(pg.osm_id) AS first_osm
  FROM matches m JOIN pg USING (prow)
  WHERE pg.has_building AND pg.has_amenity
  GROUP BY pg.amenity, pg.way),
winner AS (
  SELECT amenity, way, number_of_checkins FROM amenity_groups
  ORDER BY number_of_checkins DESC, amenity ASC NULLS LAST, first_osm ASC LIMIT 1),
visits AS (
  SELECT ev.*, pg.osm_id FROM matches m JOIN pg USING (prow) JOIN ev USING (checkin_id)
  WHERE pg.has_building AND pg.amenity = (SELECT amenity FROM winner))
"""

BUSIEST_AMENITY_BUILDING = _EVENTS_AND_MATCHES + _WINNER + """
SELECT amenity, way, number_of_checkins FROM winner
"""

VISITS_BY_DATE = _EVENTS_AND_MATCHES + _WINNER + """
SELECT date, count(*) AS number_of_checkins FROM visits GROUP BY date ORDER BY date NULLS LAST
"""

VISITS_BY_DAY_TYPE = _EVENTS_AND_MATCHES + _WINNER + """
SELECT CASE WHEN isodow(date) <= 5 THEN 'Weekday' ELSE 'Weekend' END AS day_of_week,
       count(*) AS number_of_checkins
FROM visits GROUP BY 1 ORDER BY 1
"""

_DAY_PART = """
CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN
  CASE WHEN CAST(substr(time, 1, 2) AS INT) <= 11 THEN 'Morning'
       WHEN CAST(substr(time, 1, 2) AS INT) <= 15 THEN 'Afternoon'
       WHEN CAST(substr(time, 1, 2) AS INT) <= 19 THEN 'Evening'
       ELSE 'Night' END
END"""

VISITS_BY_DAY_TYPE_AND_PART = _EVENTS_AND_MATCHES + _WINNER + f"""
SELECT dt || '-' || dp AS day_of_type_hour_type, n AS number_of_checkins FROM (
  SELECT CASE WHEN isodow(date) <= 5 THEN 'Weekday' ELSE 'Weekend' END AS dt,
         {_DAY_PART} AS dp, count(*) AS n
  FROM visits GROUP BY 1, 2)
ORDER BY dt NULLS LAST, dp NULLS LAST
"""

FRIEND_COUNTS = """
WITH e AS (SELECT DISTINCT aid, bid FROM friends)
SELECT aid AS user_id, count(*) AS number_of_friends
FROM e
WHERE aid IN (SELECT uid FROM checkins WHERE uid IS NOT NULL)
GROUP BY aid
HAVING bool_or(coalesce(bid <> aid, false))
"""

_COHORT = """,
visitors AS (SELECT DISTINCT uid FROM visits WHERE uid IS NOT NULL),
cohort AS (
  SELECT f.aid AS user_id FROM friends f
  WHERE f.bid IS NOT NULL AND f.aid <> f.bid
    AND f.aid IN (SELECT uid FROM visitors) AND f.bid IN (SELECT uid FROM visitors))
"""

COVISITING_FRIENDS = _EVENTS_AND_MATCHES + _WINNER + _COHORT + """
SELECT user_id FROM cohort
"""

COHORT_VISIT_TIMES = _EVENTS_AND_MATCHES + _WINNER + _COHORT + f"""
SELECT uid, date, {_DAY_PART} AS hour_type FROM (
  SELECT DISTINCT uid, date, time FROM visits WHERE uid IN (SELECT user_id FROM cohort))
"""

COHORT_VISITS_BY_DAY_PART = _EVENTS_AND_MATCHES + _WINNER + _COHORT + f"""
SELECT uid, hour_type, count(hour_type) AS number_of_times_checked_in FROM (
  SELECT uid, date, {_DAY_PART} AS hour_type FROM (
    SELECT DISTINCT uid, date, time FROM visits WHERE uid IN (SELECT user_id FROM cohort)))
GROUP BY uid, hour_type
ORDER BY hour_type DESC NULLS FIRST
"""

_BUILDING_VISITS = """,
bvisits AS (
  SELECT ev.*, pg.osm_id, pg.way, coalesce(pg.amenity, pg.building) AS type_building_not_null
  FROM matches m JOIN pg USING (prow) JOIN ev USING (checkin_id)
  WHERE pg.has_building)
"""

COHORT_PLACE_PROFILE = _EVENTS_AND_MATCHES + _WINNER + _COHORT + _BUILDING_VISITS + """
SELECT c.user_id, b.type_building_not_null, count(b.type_building_not_null) AS num_checkins
FROM cohort c JOIN bvisits b ON b.uid = c.user_id
GROUP BY c.user_id, b.type_building_not_null
ORDER BY c.user_id
"""

_MEMBER = """,
member AS (
  SELECT e.uid, count(*) AS count FROM cohort c JOIN ev e ON e.uid = c.user_id
  GROUP BY e.uid ORDER BY count DESC, e.uid LIMIT 1),
days AS (
  SELECT e.uid, e.date FROM ev e WHERE e.uid IN (SELECT uid FROM member) AND e.date IS NOT NULL
  GROUP BY e.uid, e.date HAVING count(*) >= 2),
seq AS (
  SELECT e.uid AS uid_checkins, e.poi AS poi_checkins, e.date AS date_checkins,
         e.time AS time_checkins, e.geom AS geom_checkins,
         row_number() OVER (PARTITION BY e.uid ORDER BY e.date, e.time NULLS LAST, e.checkin_id) AS id
  FROM ev e JOIN days d ON e.uid = d.uid AND e.date = d.date)
"""

MOST_ACTIVE_MEMBER = _EVENTS_AND_MATCHES + _WINNER + _COHORT + _MEMBER + """
SELECT uid, count FROM member
"""

MULTI_CHECKIN_DAYS = _EVENTS_AND_MATCHES + _WINNER + _COHORT + _MEMBER + """
SELECT uid, date FROM days
"""

SEQUENCED_CHECKINS = _EVENTS_AND_MATCHES + _WINNER + _COHORT + _MEMBER + """
SELECT * FROM seq
"""

DAILY_ACTIVE_USERS = _EVENTS + """,
act AS (SELECT checkin_id, uid, date FROM ev WHERE uid IS NOT NULL AND date IS NOT NULL),
cal AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM act),
per_day AS (SELECT date, count(DISTINCT uid) AS users, count(*) AS checkins FROM act GROUP BY date)
SELECT cal.date, coalesce(p.users, 0) AS users, coalesce(p.checkins, 0) AS checkins,
       (SELECT count(DISTINCT uid) FROM act WHERE act.date BETWEEN cal.date - 6 AND cal.date) AS users_7d
FROM cal LEFT JOIN per_day p USING (date)
"""

CHECKIN_TIME_HISTOGRAM = _EVENTS + """
SELECT isodow(date) AS weekday, CAST(substr(time, 1, 2) AS INT) AS hour,
       count(*) AS checkins, count(DISTINCT uid) AS users
FROM ev
WHERE date IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY 1, 2
"""

FRIEND_DEGREE_DISTRIBUTION = """
WITH e AS (SELECT DISTINCT aid, bid FROM friends WHERE bid IS NOT NULL AND aid <> bid),
users AS (SELECT aid AS u FROM friends UNION SELECT bid FROM friends WHERE bid IS NOT NULL),
deg AS (
  SELECT u, (SELECT count(*) FROM e WHERE e.aid = u) AS out_d, (SELECT count(*) FROM e WHERE e.bid = u) AS in_d
  FROM users)
SELECT 'out' AS kind, out_d AS degree, count(*) AS users FROM deg GROUP BY out_d
UNION ALL
SELECT 'in', in_d, count(*) FROM deg GROUP BY in_d
"""

INGEST_FRIENDS = """
WITH e AS (SELECT DISTINCT aid, bid FROM friends WHERE bid IS NOT NULL AND aid <> bid)
SELECT a.aid, a.bid, EXISTS (SELECT 1 FROM e b WHERE b.aid = a.bid AND b.bid = a.aid) AS mutual
FROM e a
"""

TRIANGLE_COUNTS = """
WITH e AS (SELECT aid, bid FROM friends WHERE bid IS NOT NULL AND aid <> bid),
l AS (SELECT aid AS u, bid AS v FROM e UNION SELECT bid, aid FROM e),
t AS (
  SELECT a.u AS user_id, count(*) AS tri
  FROM l a JOIN l b ON a.u = b.u AND a.v < b.v
  JOIN l c ON c.u = a.v AND c.v = b.v
  GROUP BY a.u)
SELECT n.user_id, CAST(coalesce(t.tri, 0) AS BIGINT) AS triangles
FROM (SELECT DISTINCT u AS user_id FROM l) n LEFT JOIN t USING (user_id)
"""
