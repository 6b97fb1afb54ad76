"""The same questions written as plain SQL over the delivered tables.

Each constant answers one query of this package in standard SQL (DuckDB
dialect) over the raw delivery tables named as they are delivered
(``circuits``, ``races``, ``constructors``, ``drivers``, ``results``,
``pit_stops``, ``lap_times``, ``qualifying``). They are executable
specifications: the tests run them on a second engine and compare rows.
They state whole-history results, so queries whose output carries a run
clock have none.
"""

from __future__ import annotations

# Shared definitions: processed results, current dimension rows, race_results
# and the scored (top-ten) table after every delivery has been merged.
_BASE = """
WITH res_d AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
        FROM results) WHERE rn = 1
),
proc AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) AS rn
        FROM res_d) WHERE rn = 1
),
cur_races AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1
),
cur_circuits AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) AS rn FROM circuits) WHERE rn = 1
),
cur_drivers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn FROM drivers) WHERE rn = 1
),
cur_constructors AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY constructorId ORDER BY file_date DESC) AS rn
        FROM constructors) WHERE rn = 1
),
race_results AS (
    SELECT p.raceId AS race_id, p.driverId AS driver_id, r.year AS race_year, r.name AS race_name,
           c.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
           d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
           p.grid, p.fastestLap AS fastest_lap, p.time AS race_time, p.points, p.position, p.file_date
    FROM proc p
    JOIN cur_races r ON p.raceId = r.raceId
    JOIN cur_circuits c ON r.circuitId = c.circuitId
    JOIN cur_drivers d ON p.driverId = d.driverId
    JOIN cur_constructors k ON p.constructorId = k.constructorId
),
ev AS (
    SELECT e.file_date, e.raceId AS race_id, e.driverId AS driver_id, e.position, e.points,
           r.year AS race_year, k.name AS team_name, d.name.forename || ' ' || d.name.surname AS driver_name,
           coalesce(e.position BETWEEN 1 AND 10 AND r.raceId IS NOT NULL AND d.driverId IS NOT NULL
                    AND k.constructorId IS NOT NULL, false) AS q
    FROM res_d e
    LEFT JOIN (SELECT DISTINCT raceId, year, file_date FROM races) r
           ON r.raceId = e.raceId AND r.file_date = e.file_date
    LEFT JOIN (SELECT DISTINCT driverId, name, file_date FROM drivers) d
           ON d.driverId = e.driverId AND d.file_date = e.file_date
    LEFT JOIN (SELECT DISTINCT constructorId, name, file_date FROM constructors) k
           ON k.constructorId = e.constructorId AND k.file_date = e.file_date
),
ev2 AS (
    SELECT *, max(CASE WHEN NOT q THEN file_date END) OVER (PARTITION BY race_id, driver_id) AS last_drop FROM ev
),
ins AS (
    SELECT race_id, driver_id, min(file_date) AS insert_date FROM ev2
    WHERE q AND file_date > coalesce(last_drop, '') GROUP BY race_id, driver_id
),
lst AS (SELECT race_id, driver_id, max(file_date) AS last_date FROM ev GROUP BY race_id, driver_id),
crr AS (
    SELECT a.race_year, a.team_name, a.driver_id, a.driver_name, a.race_id, z.position,
           CAST(trunc(z.points) AS INTEGER) AS points, 11 - z.position AS calculated_points
    FROM lst l
    JOIN ev z ON z.race_id = l.race_id AND z.driver_id = l.driver_id AND z.file_date = l.last_date AND z.q
    JOIN ins i ON i.race_id = l.race_id AND i.driver_id = l.driver_id
    JOIN ev a ON a.race_id = i.race_id AND a.driver_id = i.driver_id AND a.file_date = i.insert_date
)
"""

SCORED_RESULTS_SQL = _BASE + """
SELECT race_id, driver_id, race_year, team_name, driver_name, position, calculated_points FROM crr
"""

DRIVER_STANDINGS_SQL = _BASE + """
, agg AS (
    SELECT race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS total_points,
           count(*) FILTER (WHERE position = 1) AS wins
    FROM race_results GROUP BY race_year, driver_name, driver_nationality
)
SELECT race_year, driver_name, driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM agg
"""

CONSTRUCTOR_STANDINGS_SQL = _BASE + """
, agg AS (
    SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
           count(*) FILTER (WHERE position = 1) AS wins
    FROM race_results GROUP BY race_year, team
)
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM agg
"""

DOMINANT_DRIVERS_SQL = _BASE + """
SELECT driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(CAST(calculated_points AS DOUBLE)) AS avg_points
FROM crr GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC
"""

DOMINANT_DRIVERS_DECADE_SQL = _BASE + """
SELECT driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(CAST(calculated_points AS DOUBLE)) AS avg_points
FROM crr WHERE race_year BETWEEN 2011 AND 2020
GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC
"""

DRIVER_TEAM_COUNTS_SQL = _BASE + """
SELECT team_name, driver_name, count(*) AS total_races
FROM crr GROUP BY team_name, driver_name ORDER BY driver_name NULLS FIRST, total_races DESC
"""

RANKED_DRIVERS_SQL = _BASE + """
, m AS (
    SELECT driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
           avg(CAST(calculated_points AS DOUBLE)) AS avg_points
    FROM crr GROUP BY driver_name HAVING count(*) >= 50
)
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank FROM m
"""

RANKED_TEAMS_SQL = _BASE + """
, m AS (
    SELECT team_name, count(*) AS total_races, sum(calculated_points) AS total_points,
           avg(CAST(calculated_points AS DOUBLE)) AS avg_points
    FROM crr GROUP BY team_name HAVING count(*) >= 100
)
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank FROM m
"""

TOP_DRIVER_TREND_SQL = _BASE + """
, m AS (
    SELECT driver_name, avg(CAST(calculated_points AS DOUBLE)) AS avg_points
    FROM crr GROUP BY driver_name HAVING count(*) >= 50
),
top AS (SELECT driver_name FROM (SELECT *, rank() OVER (ORDER BY avg_points DESC) AS rk FROM m) WHERE rk <= 10)
SELECT race_year, driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(CAST(calculated_points AS DOUBLE)) AS avg_points
FROM crr WHERE EXISTS (SELECT 1 FROM top WHERE top.driver_name IS NOT DISTINCT FROM crr.driver_name)
GROUP BY race_year, driver_name ORDER BY race_year, avg_points DESC
"""

TOP_TEAM_TREND_SQL = _BASE + """
, m AS (
    SELECT team_name, avg(CAST(calculated_points AS DOUBLE)) AS avg_points
    FROM crr GROUP BY team_name HAVING count(*) >= 100
),
top AS (SELECT team_name FROM (SELECT *, rank() OVER (ORDER BY avg_points DESC) AS rk FROM m) WHERE rk <= 5)
SELECT race_year, team_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(CAST(calculated_points AS DOUBLE)) AS avg_points
FROM crr WHERE team_name IN (SELECT team_name FROM top)
GROUP BY race_year, team_name ORDER BY race_year, avg_points DESC
"""

SEASON_RESULTS_SLICE_SQL = _BASE + """
SELECT race_id, driver_id, race_year, file_date, points, position FROM race_results
WHERE race_year IN (SELECT race_year FROM race_results WHERE file_date = '2021-04-18')
"""

RACE_RESULTS_TOTALS_SQL = _BASE + """
SELECT count(*) AS rows, count(DISTINCT race_name) AS distinct_race_names,
       sum(CAST(points AS DOUBLE)) AS total_points
FROM race_results
"""

DRIVER_SEASON_TOTALS_SQL = _BASE + """
SELECT sum(CAST(points AS DOUBLE)) AS total_points, count(DISTINCT race_name) AS number_of_races
FROM race_results WHERE driver_id = 1 AND race_year = 2020
"""

POINTS_BY_DRIVER_SQL = _BASE + """
SELECT driver_name, sum(CAST(points AS DOUBLE)) AS total_points
FROM race_results WHERE race_year = 2020 GROUP BY driver_name
"""

POINTS_RACES_BY_YEAR_DRIVER_SQL = _BASE + """
SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points,
       count(DISTINCT race_name) AS number_of_races
FROM race_results WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name
"""

SEASON_DRIVER_POINTS_RANK_SQL = _BASE + """
, agg AS (
    SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points,
           count(DISTINCT race_name) AS number_of_races
    FROM race_results WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank FROM agg
"""

RACE_RESULTS_SEASON_SQL = _BASE + """
SELECT race_id, driver_id, race_year, driver_name, team, points, position FROM race_results
WHERE race_year = 2020
"""

RACE_RESULTS_SEASON_TWICE_SQL = _BASE + """
SELECT race_id, driver_id, race_year, driver_name, team, points, position FROM race_results
WHERE race_year = 2020
UNION ALL
SELECT race_id, driver_id, race_year, driver_name, team, points, position FROM race_results
WHERE race_year = 2020
"""

RACE_RESULTS_VIEWS_SQL = _BASE + """
SELECT 'v_race_results' AS view_name, count(*) FILTER (WHERE race_year = 2018) AS rows FROM race_results
UNION ALL
SELECT 'gv_race_results', count(*) FILTER (WHERE race_year = 2012) FROM race_results
UNION ALL
SELECT 'pv_race_results', count(*) FILTER (WHERE race_year = 2000) FROM race_results
"""

RACE_RESULTS_PER_SEASON_SQL = _BASE + """
SELECT race_year, count(*) AS rows FROM race_results GROUP BY race_year
"""

PROCESSED_RESULTS_SQL = _BASE + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       position, positionText AS position_text, points, laps, file_date
FROM proc
"""

RESULTS_AFTER_DELETE_SQL = _BASE + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points
FROM proc WHERE NOT coalesce(position > 10, false)
"""

RESULTS_AFTER_UPDATE_SQL = _BASE + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM proc
"""

RESULTS_INSERT_MISSING_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points, file_date
FROM (SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY file_date) AS rn FROM results) WHERE rn = 1
"""

RESULTS_PARTITION_OVERWRITE_SQL = _BASE + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points, file_date FROM proc
"""

RESULTS_PARTITION_DROP_SQL = _BASE + """
SELECT resultId AS result_id, raceId AS race_id FROM proc
WHERE raceId NOT IN (SELECT raceId FROM results WHERE file_date = '2021-04-18')
"""

DUPLICATE_RESULT_KEYS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT resultId) AS result_ids,
       count(*) AS rows, min(resultId) AS lowest_result_id
FROM results GROUP BY raceId, driverId HAVING count(DISTINCT resultId) >= 2
"""

ROWS_PER_RACE_SQL = """
SELECT file_date, raceId AS race_id, count(*) AS rows, count(DISTINCT driverId) AS distinct_drivers
FROM results GROUP BY file_date, raceId ORDER BY file_date, race_id DESC
"""

FEED_RACE_PROFILE_SQL = """
SELECT 'lap_times' AS feed, file_date, raceId AS race_id, count(*) AS rows,
       count(DISTINCT driverId) AS drivers, max(lap) AS max_lap
FROM lap_times GROUP BY file_date, raceId
UNION ALL
SELECT 'qualifying', file_date, raceId, count(*), count(DISTINCT driverId), CAST(NULL AS INTEGER)
FROM qualifying GROUP BY file_date, raceId
UNION ALL
SELECT 'pit_stops', file_date, raceId, count(*), count(DISTINCT driverId), max(lap)
FROM pit_stops GROUP BY file_date, raceId
"""

_CIRCUIT_RACES = """
WITH cur_circuits AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) AS rn FROM circuits) WHERE rn = 1
),
cur_races AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1
),
c AS (
    SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name AS circuit_name, location, country,
           lat AS latitude, lng AS longitude, alt AS altitude
    FROM cur_circuits WHERE circuitId < 70
),
r AS (
    SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name AS race_name, date
    FROM cur_races WHERE year = 2019
)
"""

CIRCUIT_RACES_INNER_SQL = _CIRCUIT_RACES + """
SELECT c.circuit_id, c.circuit_name, c.location, c.country, r.race_name, r.round, r.race_id
FROM c JOIN r ON c.circuit_id = r.circuit_id
"""

CIRCUIT_RACES_LEFT_SQL = _CIRCUIT_RACES + """
SELECT c.circuit_id, c.circuit_name, c.location, c.country, r.race_name, r.round, r.race_id
FROM c LEFT JOIN r ON c.circuit_id = r.circuit_id
"""

CIRCUIT_RACES_RIGHT_SQL = _CIRCUIT_RACES + """
SELECT c.circuit_id, c.circuit_name, c.location, c.country, r.race_name, r.round, r.race_id
FROM c RIGHT JOIN r ON c.circuit_id = r.circuit_id
"""

CIRCUIT_RACES_SEMI_SQL = _CIRCUIT_RACES + """
SELECT * FROM c WHERE circuit_id IN (SELECT circuit_id FROM r)
"""

CIRCUIT_RACES_ANTI_SQL = _CIRCUIT_RACES + """
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.circuit_id = c.circuit_id)
"""

RACES_WITHOUT_CIRCUIT_SQL = _CIRCUIT_RACES + """
SELECT race_id, race_year, round, circuit_id, race_name, date FROM r
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.circuit_id = r.circuit_id)
"""

CIRCUIT_RACES_CROSS_SQL = _CIRCUIT_RACES + """
SELECT r.race_id, r.race_name, c.circuit_id, c.circuit_name FROM r CROSS JOIN c
"""

CIRCUIT_STATISTICS_SQL = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) AS rn FROM circuits) WHERE rn = 1
)
SELECT 'count' AS summary, CAST(count(circuitId) AS DOUBLE) AS circuit_id, CAST(count(lat) AS DOUBLE) AS latitude,
       CAST(count(lng) AS DOUBLE) AS longitude, CAST(count(alt) AS DOUBLE) AS altitude FROM cur
UNION ALL
SELECT 'mean', avg(circuitId), avg(lat), avg(lng), avg(alt) FROM cur
UNION ALL
SELECT 'stddev', stddev_samp(circuitId), stddev_samp(lat), stddev_samp(lng), stddev_samp(alt) FROM cur
UNION ALL
SELECT 'min', min(circuitId), min(lat), min(lng), min(alt) FROM cur
UNION ALL
SELECT 'max', max(circuitId), max(lat), max(lng), max(alt) FROM cur
"""

FIRST_CIRCUITS_SQL = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) AS rn FROM circuits) WHERE rn = 1
)
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, country FROM cur ORDER BY circuitId LIMIT 10
"""

RACES_FOR_YEAR_SQL = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1
)
SELECT raceId AS race_id, round, circuitId AS circuit_id, name, date FROM cur WHERE year = 2020
"""

WEEKLY_DELIVERY_WINDOWS_SQL = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1
),
s AS (
    SELECT try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') AS start FROM cur
    WHERE time SIMILAR TO '[0-9][0-9]:[0-9][0-9]:[0-9][0-9]'
),
w AS (
    SELECT TIMESTAMP '1970-01-04 22:00:00'
           + INTERVAL 1 HOUR * (168 * floor(epoch(start - TIMESTAMP '1970-01-04 22:00:00') / 3600 / 168)) AS window_start
    FROM s WHERE start IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 168 HOUR AS window_end,
       strftime(window_start + INTERVAL 168 HOUR, '%Y-%m-%d') AS label, count(*) AS races
FROM w GROUP BY window_start
"""

# Row history of the drivers snapshots: versions are the delivery dates in
# order, and a row lives from the version it appears with these values until
# the first version where the driver changes or is missing.
_DRIVER_VERSIONS = """
WITH v AS (SELECT file_date, CAST(row_number() OVER (ORDER BY file_date) - 1 AS INTEGER) AS version
           FROM (SELECT DISTINCT file_date FROM drivers)),
snap AS (
    SELECT DISTINCT v.version, d.driverId AS driver_id, d.driverRef AS driver_ref, d.number, d.code,
           d.name.forename || ' ' || d.name.surname AS name, d.dob, d.nationality
    FROM drivers d JOIN v USING (file_date)
),
nv AS (SELECT max(version) AS last_version FROM v),
runs AS (
    SELECT *, version - row_number() OVER (
        PARTITION BY driver_id, driver_ref, number, code, name, dob, nationality ORDER BY version) AS grp
    FROM snap
),
hist AS (
    SELECT driver_id, driver_ref, number, code, name, dob, nationality,
           min(version) AS from_version, max(version) + 1 AS end_version
    FROM runs GROUP BY driver_id, driver_ref, number, code, name, dob, nationality, grp
)
"""

DRIVERS_HISTORY_VERSIONS_SQL = _DRIVER_VERSIONS + """
SELECT h.driver_id, h.driver_ref, h.number, h.code, h.name, h.dob, h.nationality,
       CAST(h.from_version AS INTEGER) AS from_version,
       CAST(CASE WHEN h.end_version > nv.last_version THEN NULL ELSE h.end_version END AS INTEGER) AS to_version,
       CAST(vf.file_date AS TIMESTAMP) AS from_ts,
       CAST(vt.file_date AS TIMESTAMP) AS to_ts
FROM hist h CROSS JOIN nv
JOIN v vf ON vf.version = h.from_version
LEFT JOIN v vt ON vt.version = h.end_version
"""

DRIVERS_AS_OF_VERSION_SQL = _DRIVER_VERSIONS + """
SELECT driver_id, driver_ref, number, code, name, dob, nationality FROM snap WHERE version = 1
"""

DRIVERS_AS_OF_TIME_SQL = _DRIVER_VERSIONS + """
SELECT driver_id, driver_ref, number, code, name, dob, nationality FROM snap
WHERE version = (SELECT max(version) FROM v WHERE CAST(file_date AS TIMESTAMP) <= TIMESTAMP '2021-04-01 00:00:00')
"""

DRIVERS_HISTORY_SUMMARY_SQL = _DRIVER_VERSIONS + """
, pairs AS (
    SELECT v.version, v.file_date,
           (SELECT count(*) FROM snap a WHERE a.version = v.version AND NOT EXISTS (
                SELECT 1 FROM snap b WHERE b.version = v.version - 1 AND b.driver_id = a.driver_id)) AS inserted,
           (SELECT count(*) FROM snap a JOIN snap b ON a.driver_id = b.driver_id
             WHERE a.version = v.version AND b.version = v.version - 1
               AND (a.driver_ref, a.number, a.code, a.name, a.dob, a.nationality) IS DISTINCT FROM
                   (b.driver_ref, b.number, b.code, b.name, b.dob, b.nationality)) AS updated,
           (SELECT count(*) FROM snap b WHERE b.version = v.version - 1 AND NOT EXISTS (
                SELECT 1 FROM snap a WHERE a.version = v.version AND a.driver_id = b.driver_id)) AS deleted
    FROM v
)
SELECT CAST(version AS INTEGER) AS version, CAST(file_date AS TIMESTAMP) AS ts, inserted, updated, deleted FROM pairs
"""

DRIVERS_RESTORE_DELETED_SQL = _DRIVER_VERSIONS + """
SELECT driver_id, driver_ref, number, code, name, dob, nationality FROM snap
WHERE version = (SELECT last_version FROM nv)
UNION ALL
SELECT driver_id, driver_ref, number, code, name, dob, nationality FROM snap s
WHERE version = 1 AND driver_id NOT IN (SELECT driver_id FROM snap WHERE version = (SELECT last_version FROM nv))
"""

DRIVERS_HISTORY_PURGE_SQL = _DRIVER_VERSIONS + """
SELECT h.driver_id, h.driver_ref, h.number, h.code, h.name, h.dob, h.nationality,
       CAST(h.from_version AS INTEGER) AS from_version,
       CAST(CASE WHEN h.end_version > nv.last_version THEN NULL ELSE h.end_version END AS INTEGER) AS to_version
FROM hist h CROSS JOIN nv
WHERE h.end_version > nv.last_version
"""

LAP_TIMES_CURRENT_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn
      FROM lap_times) WHERE rn = 1
"""

STREAM_RESULTS_SQL = _BASE + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       position, positionText AS position_text, points, laps, file_date
FROM proc
"""

RESULTS_TYPED_JSON_READ_SQL = """
SELECT resultId AS result_id, raceId AS race_id,
       CASE WHEN resultId % 100 = 0 THEN NULL ELSE grid END AS grid,
       CAST(NULL AS FLOAT) AS fastest_lap_speed, points
FROM results
"""

LAP_PACE_SQL = """
WITH laps AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn
        FROM lap_times) WHERE rn = 1
),
cur_races AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1
),
cur_drivers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn FROM drivers) WHERE rn = 1
),
agg AS (
    SELECT r.year AS race_year, l.driverId AS driver_id, count(*) AS laps, min(l.milliseconds) AS fastest_ms,
           avg(CAST(l.milliseconds AS DOUBLE)) AS mean_ms, sum(CAST(l.milliseconds AS BIGINT)) AS total_ms
    FROM laps l JOIN cur_races r ON l.raceId = r.raceId
    WHERE l.milliseconds IS NOT NULL
    GROUP BY r.year, l.driverId
)
SELECT a.race_year, a.driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       a.laps, a.fastest_ms, a.mean_ms, a.total_ms
FROM agg a LEFT JOIN cur_drivers d ON a.driver_id = d.driverId
"""

PIT_STOP_PACE_SQL = """
WITH stops AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS rn
        FROM pit_stops) WHERE rn = 1
),
cur_races AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1
),
cur_drivers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn FROM drivers) WHERE rn = 1
),
agg AS (
    SELECT r.year AS race_year, s.driverId AS driver_id, count(*) AS stops, count(DISTINCT s.raceId) AS races,
           min(s.milliseconds) AS fastest_ms, avg(CAST(s.milliseconds AS DOUBLE)) AS mean_ms,
           sum(CAST(s.milliseconds AS BIGINT)) AS total_ms
    FROM stops s JOIN cur_races r ON s.raceId = r.raceId
    GROUP BY r.year, s.driverId
)
SELECT a.race_year, a.driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       a.stops, a.races, a.fastest_ms, a.mean_ms, a.total_ms
FROM agg a LEFT JOIN cur_drivers d ON a.driver_id = d.driverId
"""

POSITION_GAINS_SQL = _BASE + """
SELECT race_year, driver_name, count(*) AS finishes, sum(CAST(grid - position AS BIGINT)) AS places_gained,
       max(grid - position) AS best_gain
FROM race_results WHERE grid > 0 AND position IS NOT NULL
GROUP BY race_year, driver_name
"""

# Processed rows of the feeds that the reports on single races start from.
_FEEDS = """
WITH laps AS (
    SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
stops AS (
    SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
),
proc AS (
    SELECT * FROM (
        SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1)
    QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1
),
cars AS (SELECT * FROM proc QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1),
quali AS (
    SELECT * FROM (SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) = 1)
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY qualifyId) = 1
),
race AS (SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1),
circuit AS (SELECT * FROM circuits QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) = 1),
driver AS (SELECT * FROM drivers QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) = 1),
team AS (SELECT * FROM constructors QUALIFY row_number() OVER (PARTITION BY constructorId ORDER BY file_date DESC) = 1)
"""

LAP_TIME_SUMMARY_SQL = _FEEDS + """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS timed_laps, min(milliseconds) AS fastest_ms,
       avg(milliseconds) AS mean_ms, median(milliseconds) AS median_ms, stddev_samp(milliseconds) AS spread_ms
FROM laps WHERE milliseconds IS NOT NULL GROUP BY ALL
"""

RACE_STINTS_SQL = _FEEDS + """
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INT) AS stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, min(milliseconds) AS fastest_ms, median(milliseconds) AS median_ms
FROM (SELECT l.*, 1 + (SELECT count(DISTINCT s.lap) FROM stops s
                       WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint FROM laps l)
GROUP BY raceId, driverId, stint
"""

TYRE_PACE_SQL = _FEEDS + """,
aged AS (
    SELECT l.*, l.lap - coalesce((SELECT max(s.lap) FROM stops s
                                  WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap), 0) AS age
    FROM laps l WHERE l.milliseconds IS NOT NULL
)
SELECT r.circuitId AS circuit_id, a.age AS laps_since_stop, count(*) AS laps, min(a.milliseconds) AS fastest_ms, avg(a.milliseconds) AS mean_ms
FROM aged a JOIN race r ON a.raceId = r.raceId
GROUP BY ALL
"""

COMEBACK_DRIVES_SQL = _FEEDS + """,
gain AS (
    SELECT c.raceId, c.driverId, l.position AS first_lap_position, c.position, l.position - c.position AS places_gained
    FROM cars c JOIN laps l ON c.raceId = l.raceId AND c.driverId = l.driverId AND l.lap = 1
)
SELECT raceId AS race_id, driverId AS driver_id, first_lap_position, position, places_gained
FROM gain g
WHERE places_gained > 0 AND places_gained = (SELECT max(o.places_gained) FROM gain o WHERE o.raceId = g.raceId)
"""

LAP_RECORD_PROGRESSION_SQL = _FEEDS + """,
timed AS (
    SELECT r.circuitId, r.date, l.* FROM laps l JOIN race r ON l.raceId = r.raceId WHERE l.milliseconds IS NOT NULL
),
best AS (SELECT circuitId, date, min(milliseconds) AS ms FROM timed GROUP BY ALL),
record AS (SELECT *, (SELECT min(e.ms) FROM best e WHERE e.circuitId = b.circuitId AND e.date < b.date) AS previous_ms FROM best b)
SELECT t.circuitId AS circuit_id, c.name AS circuit_name, t.date AS race_date, t.raceId AS race_id, t.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, t.lap, t.milliseconds, r.previous_ms
FROM timed t JOIN record r ON t.circuitId = r.circuitId AND t.date = r.date AND t.milliseconds = r.ms
LEFT JOIN circuit c ON t.circuitId = c.circuitId LEFT JOIN driver d ON t.driverId = d.driverId
WHERE r.previous_ms IS NULL OR r.ms < r.previous_ms
"""

QUALIFYING_VS_FINISH_SQL = _FEEDS + """
SELECT p.resultId AS result_id, p.raceId AS race_id, p.driverId AS driver_id, q.position AS qualifying_position, p.grid, p.position,
       q.position - nullif(p.grid, 0) AS grid_change, nullif(p.grid, 0) - p.position AS places_gained,
       q.position - p.position AS overall_change
FROM proc p LEFT JOIN quali q ON p.raceId = q.raceId AND p.driverId = q.driverId
"""

TEAM_PIT_STOPS_SQL = _FEEDS + """
SELECT s.raceId AS race_id, c.constructorId AS constructor_id, any_value(t.name) AS team, count(DISTINCT s.driverId) AS cars,
       count(*) AS stops, min(s.milliseconds) AS fastest_ms, avg(s.milliseconds) AS mean_ms,
       CAST(sum(s.milliseconds) AS BIGINT) AS total_ms
FROM stops s LEFT JOIN cars c ON s.raceId = c.raceId AND s.driverId = c.driverId
LEFT JOIN team t ON c.constructorId = t.constructorId
GROUP BY s.raceId, c.constructorId
"""

TEAMMATE_DUELS_SQL = _FEEDS + """,
entry AS (
    SELECT r.year, c.*, q.position AS start FROM cars c JOIN race r ON c.raceId = r.raceId
    LEFT JOIN quali q ON c.raceId = q.raceId AND c.driverId = q.driverId
)
SELECT a.year AS race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b, count(*) AS races,
       count(*) FILTER (a.positionOrder < b.positionOrder) AS a_ahead, count(*) FILTER (b.positionOrder < a.positionOrder) AS b_ahead,
       count(*) FILTER (a.start < b.start) AS a_qualified_ahead, count(*) FILTER (b.start < a.start) AS b_qualified_ahead
FROM entry a JOIN entry b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY ALL
"""

STANDINGS_AFTER_ROUND_SQL = _BASE + """,
placed AS (SELECT x.*, r.round FROM race_results x JOIN cur_races r ON x.race_id = r.raceId),
rounds AS (SELECT DISTINCT race_year, round FROM placed),
totals AS (
    SELECT n.race_year, n.round, p.driver_name, p.driver_nationality, sum(CAST(p.points AS DOUBLE)) AS total_points,
           count(*) FILTER (p.position = 1) AS wins
    FROM rounds n JOIN placed p ON p.race_year = n.race_year AND p.round <= n.round
    GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year, round ORDER BY total_points DESC, wins DESC) AS INT) AS rank FROM totals
"""

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, '{column}' AS column_name, {column} AS id, count(*) AS rows, count(DISTINCT raceId) AS races,
       min(file_date) AS first_file_date
FROM {feed} WHERE {column} NOT IN (SELECT {column} FROM {dimension}) GROUP BY {column}"""
    for feed, column, dimension in [
        ("results", "raceId", "races"), ("results", "driverId", "drivers"), ("results", "constructorId", "constructors"),
        ("qualifying", "raceId", "races"), ("qualifying", "driverId", "drivers"), ("qualifying", "constructorId", "constructors"),
        ("pit_stops", "raceId", "races"), ("pit_stops", "driverId", "drivers"), ("lap_times", "raceId", "races"),
        ("lap_times", "driverId", "drivers"), ("races", "circuitId", "circuits"),
    ]
)

_LAPS = """
WITH laps AS (
    SELECT raceId AS race_id, driverId AS driver_id, lap, position, milliseconds FROM lap_times
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
)
"""

LIVE_TIMING_SQL = _LAPS + """
, marked AS (
    SELECT *, max(lap) OVER car AS last_lap, min(milliseconds) OVER car AS best_ms
    FROM laps WINDOW car AS (PARTITION BY race_id, driver_id)
)
SELECT race_id, driver_id, count(*) AS laps, last_lap,
       max(position) FILTER (lap = last_lap) AS position, max(milliseconds) FILTER (lap = last_lap) AS last_ms,
       best_ms, min(lap) FILTER (milliseconds = best_ms) AS best_lap
FROM marked GROUP BY race_id, driver_id, last_lap, best_ms
"""

RACE_TRACE_SQL = _LAPS + """
, summed AS (
    SELECT a.race_id, a.driver_id, a.lap,
           CASE WHEN a.lap >= 1 AND count(b.milliseconds) = a.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END AS elapsed_ms
    FROM laps a LEFT JOIN laps b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap BETWEEN 1 AND a.lap
    GROUP BY a.race_id, a.driver_id, a.lap
),
placed AS (
    SELECT a.race_id, a.driver_id, a.lap, a.elapsed_ms,
           CASE WHEN a.elapsed_ms IS NOT NULL THEN 1 + count(*) FILTER (b.elapsed_ms < a.elapsed_ms) END AS place,
           a.elapsed_ms - min(b.elapsed_ms) AS gap_to_leader_ms,
           a.elapsed_ms - max(b.elapsed_ms) FILTER (b.elapsed_ms < a.elapsed_ms) AS gap_ahead_ms
    FROM summed a LEFT JOIN summed b ON a.race_id = b.race_id AND a.lap = b.lap
    GROUP BY a.race_id, a.driver_id, a.lap, a.elapsed_ms
)
SELECT a.*, b.place - a.place AS places_gained
FROM placed a LEFT JOIN placed b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap = a.lap - 1
"""

LAP_RESULT_CONFLICTS_SQL = _BASE + """
, laps AS (
    SELECT raceId AS race_id, driverId AS driver_id, milliseconds FROM lap_times
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
cars AS (
    SELECT race_id, driver_id, count(*) AS n, bool_and(milliseconds IS NOT NULL) AS timed,
           sum(milliseconds) AS total_ms, min(milliseconds) AS fastest_ms
    FROM laps GROUP BY race_id, driver_id
),
finishes AS (
    SELECT raceId AS race_id, driverId AS driver_id, laps, milliseconds,
           CASE WHEN regexp_full_match(fastestLapTime, '[0-9]+:[0-5][0-9][.][0-9]{3}')
                THEN CAST(split_part(fastestLapTime, ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(fastestLapTime, ':', 2), '.', '') AS BIGINT) END AS best_ms
    FROM proc WHERE raceId IN (SELECT race_id FROM laps)
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1
)
SELECT race_id, driver_id, 'no result' AS conflict, NULL AS result_value, n AS laps_value
FROM cars ANTI JOIN finishes USING (race_id, driver_id)
UNION ALL
SELECT race_id, driver_id, 'lap count', laps, coalesce(n, 0)
FROM finishes LEFT JOIN cars USING (race_id, driver_id) WHERE laps <> coalesce(n, 0)
UNION ALL
SELECT race_id, driver_id, 'race time', milliseconds, total_ms
FROM finishes JOIN cars USING (race_id, driver_id) WHERE laps = n AND timed AND milliseconds <> total_ms
UNION ALL
SELECT race_id, driver_id, 'fastest lap', best_ms, fastest_ms
FROM finishes JOIN cars USING (race_id, driver_id) WHERE laps = n AND timed AND best_ms <> fastest_ms
"""
