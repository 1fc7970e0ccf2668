"""DuckDB SQL equivalents of the queries in :mod:`flockplan.queries.optimum`."""

from flockplan.queries.dataset_sql import (
    FLIGHTS,
    HUB_TRIPS,
    MERGED_LINES,
    OPTIMUM,
    ROSTER,
    SCORED,
    flights_sql,
    trip_optimum_sql,
)

EXACT_OPTIMUM = f"""WITH {OPTIMUM}
SELECT group_id, array_to_string(genes, ',') AS genes, fare, cost - fare - surcharge AS wait, surcharge, cost
FROM optimum"""

PLAN_PAIRED_LAYOUT = f"""WITH {FLIGHTS}, {ROSTER}, {trip_optimum_sql(HUB_TRIPS, stride=2)}
SELECT group_id, pos, r.origin, o.option_no AS out_option, o.price AS out_price,
       b.option_no AS return_option, b.price AS return_price, cost AS group_cost
FROM optimum JOIN roster r USING (group_id)
JOIN flights o ON o.origin = r.origin AND o.dest = 'HUB' AND o.option_no = genes[2 * pos + 1]
JOIN flights b ON b.origin = 'HUB' AND b.dest = r.origin AND b.option_no = genes[2 * pos + 2]"""

OPTIMALITY_GAP = f"""WITH {SCORED}, {trip_optimum_sql(HUB_TRIPS)}
SELECT o.group_id, o.n AS group_size, o.cost AS min_cost, s.cost AS best_cost, s.cost - o.cost AS gap,
       IF(o.cost > 0, (s.cost - o.cost) / o.cost, NULL) AS gap_ratio
FROM optimum o LEFT JOIN scored s ON s.group_id = o.group_id AND s.rank_no = 1"""

CHEAPEST_FARE_BASELINE = f"""WITH {OPTIMUM},
cheapest AS (
    SELECT * FROM flights WHERE option_no < 10
    QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY price, option_no) = 1),
alone AS (
    SELECT group_id, sum(o.price + b.price)::BIGINT AS fare,
           (count(*) * (max(o.arrive_min) - min(b.depart_min)) + sum(b.depart_min - o.arrive_min))::BIGINT AS wait,
           IF(max(o.arrive_min) > min(b.depart_min), 50, 0)::BIGINT AS surcharge
    FROM roster r JOIN cheapest o ON o.origin = r.origin AND o.dest = 'HUB'
    JOIN cheapest b ON b.origin = 'HUB' AND b.dest = r.origin GROUP BY group_id)
SELECT a.*, a.fare + a.wait + a.surcharge AS cost, a.fare + a.wait + a.surcharge - o.cost AS saving
FROM alone a JOIN optimum o USING (group_id)"""

_MEETING_TRIPS = """
SELECT *, unnest((SELECT list_distinct(list_append(list(airport), 'HUB')) FROM meeting_airports)) AS hub FROM roster"""

BEST_MEETING_AIRPORT = f"""WITH {FLIGHTS}, {ROSTER}, {trip_optimum_sql(_MEETING_TRIPS)}
SELECT o.group_id, first(o.hub ORDER BY o.cost, o.hub) AS airport, min(o.cost) AS cost,
       count(*)::INT AS feasible_airports, min(usual.cost) AS hub_cost
FROM optimum o JOIN meeting_airports m ON m.airport = o.hub
LEFT JOIN optimum usual ON usual.group_id = o.group_id AND usual.hub = 'HUB'
GROUP BY o.group_id"""

SHARED_PROBLEMS = f"""WITH {OPTIMUM}
SELECT group_id, first(group_id) OVER (PARTITION BY origins ORDER BY group_seq, group_id) AS solved_as,
       count(*) OVER (PARTITION BY origins) AS group_count, cost
FROM (SELECT *, list_transform(members, lambda m: m.origin) AS origins FROM travel_groups)
JOIN optimum USING (group_id)"""

_ROUTES = """SELECT origin, dest, list((depart_min, arrive_min, price) ORDER BY option_no)::VARCHAR AS options
FROM flights WHERE option_no < 10 GROUP BY origin, dest"""
_MERGED_FLIGHTS = f"{MERGED_LINES}, {flights_sql('merged_lines')}"

REPLAN_CHANGED_GROUPS = f"""WITH {ROSTER},
changed AS MATERIALIZED (
    SELECT origin, dest FROM (WITH {FLIGHTS} {_ROUTES}) a FULL JOIN (WITH {_MERGED_FLIGHTS} {_ROUTES}) b
    USING (origin, dest) WHERE a.options IS DISTINCT FROM b.options),
affected AS (
    SELECT DISTINCT group_id FROM roster
    WHERE origin IN (SELECT origin FROM changed WHERE dest = 'HUB'
                     UNION SELECT dest FROM changed WHERE origin = 'HUB')),
old_plans AS MATERIALIZED (WITH {FLIGHTS}, {trip_optimum_sql(HUB_TRIPS)} FROM optimum),
new_plans AS MATERIALIZED (WITH {_MERGED_FLIGHTS}, {trip_optimum_sql(HUB_TRIPS)} FROM optimum)
SELECT group_id, a.cost AS old_cost, array_to_string(b.genes, ',') AS new_genes, b.cost AS new_cost
FROM affected LEFT JOIN old_plans a USING (group_id) LEFT JOIN new_plans b USING (group_id)"""
