"""DuckDB SQL equivalents of the queries in :mod:`flockplan.queries.timetable`."""

from flockplan.queries.dataset_sql import FLIGHTS, MERGED_LINES, ROSTER, flights_sql

READ_TIMETABLE = f"""WITH {FLIGHTS}
SELECT origin, dest, option_no, depart, arrive, depart_min, arrive_min, price FROM flights"""

TIMETABLE_REJECTS = f"""WITH {FLIGHTS}
SELECT line_no, line_text,
       CASE WHEN field_count = 1 AND origin = '' THEN 'blank' WHEN field_count != 5 THEN 'field_count'
            WHEN depart_min IS NULL OR arrive_min IS NULL THEN 'bad_time' ELSE 'bad_price' END AS reason
FROM parsed ANTI JOIN flights USING (line_no)"""

NUMBER_OPTIONS = (
    f"WITH {FLIGHTS} SELECT line_no, origin, dest, option_no, option_count FROM flights"
)

ROUTE_OPTIONS = f"""WITH {FLIGHTS}
SELECT origin, dest, count(*) AS option_count,
       string_agg(concat_ws(',', depart, arrive, price), ';' ORDER BY line_no) AS flights
FROM flights GROUP BY origin, dest"""

ROUTE_COVERAGE = f"""WITH {FLIGHTS}
SELECT origin, dest, count(*) AS option_count,
       min(price) FILTER (option_no < 10) AS cheapest_searched, min(price) FILTER (option_no >= 10) AS cheapest_ignored,
       count(*) - count(DISTINCT (depart_min, arrive_min, price)) AS repeated_count,
       count(*) FILTER (arrive_min < depart_min) AS overnight_count
FROM flights GROUP BY origin, dest"""

CONNECTING_FLIGHTS = f"""WITH {FLIGHTS}, {ROSTER},
stranded AS (
    SELECT * FROM (SELECT origin, 'out' AS leg, origin AS start, 'HUB' AS finish FROM roster
                   UNION SELECT origin, 'return', 'HUB', origin FROM roster) trip
    WHERE origin != 'HUB' AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.origin = start AND f.dest = finish)),
ways AS (
    SELECT s.origin, s.leg, a.dest AS via, a.line_no AS first_line_no, b.line_no AS second_line_no,
           (b.depart_min - a.arrive_min + 1440) % 1440 AS layover, a.price + b.price AS price
    FROM stranded s JOIN flights a ON a.origin = s.start JOIN flights b ON b.origin = a.dest AND b.dest = s.finish
    WHERE a.dest NOT IN (s.start, s.finish))
SELECT origin, leg, via, first_line_no, second_line_no, layover, price
FROM stranded LEFT JOIN (
    SELECT * FROM ways WHERE layover BETWEEN 45 AND 360
    QUALIFY row_number() OVER (PARTITION BY origin, leg ORDER BY price, layover, first_line_no, second_line_no) = 1
) USING (origin, leg)"""

CHEAPEST_PATHS_TO_HUB = f"""WITH RECURSIVE {FLIGHTS},
routes AS (SELECT origin, dest, min(price) AS price FROM flights WHERE price > 0 AND origin != 'HUB' GROUP BY ALL),
paths(airport, total_price, legs, next_airport) USING KEY (airport) AS (
    SELECT 'HUB', 0::BIGINT, 0, ''
    UNION ALL
    SELECT r.origin, p.total_price + r.price, p.legs + 1, r.dest
    FROM paths p JOIN routes r ON r.dest = p.airport LEFT JOIN recurring.paths known ON known.airport = r.origin
    WHERE known.airport IS NULL
       OR (p.total_price + r.price, p.legs + 1, r.dest) < (known.total_price, known.legs, known.next_airport)
    QUALIFY row_number() OVER (PARTITION BY r.origin ORDER BY p.total_price + r.price, p.legs, r.dest) = 1)
SELECT * FROM paths WHERE airport != 'HUB'"""

MERGE_TIMETABLE_CHANGES = f"""WITH {MERGED_LINES}, {flights_sql("merged_lines")}
SELECT line_no, m.line_text,
       CASE WHEN loaded_text IS NULL THEN 'inserted' WHEN loaded_text != m.line_text THEN 'updated' ELSE 'kept' END
           AS status,
       option_no
FROM merged_lines m LEFT JOIN flights USING (line_no)"""
