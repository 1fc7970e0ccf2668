"""Shared DuckDB common table expressions (CTEs) used to build the SQL versions of the queries."""

_CLOCK_PATTERN = "([01]?[0-9]|2[0-3]):[0-5]?[0-9]"


def minutes_sql(time_expr: str) -> str:
    """Build SQL that parses an HH:MM string into minutes after midnight, or null if it is invalid."""
    minutes_expr = f"60 * split_part({time_expr}, ':', 1)::INT + split_part({time_expr}, ':', 2)::INT"
    return f"CASE WHEN regexp_full_match({time_expr}, '{_CLOCK_PATTERN}') THEN {minutes_expr} END"


def price(price_expr: str) -> str:
    """Build SQL that parses a price string into an integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({price_expr}, ' *[+-]?[0-9]{{1,9}}') THEN trim({price_expr})::BIGINT END"


def flights_sql(lines_table: str, per: str | None = None) -> str:
    """Build the ``parsed`` and ``flights`` CTEs from a table of timetable lines.

    If the table holds several timetables, ``per`` names the column to partition them by.
    """
    partition_prefix = f"{per}, " if per else ""
    return f"""
parsed AS (
    SELECT {partition_prefix}line_no, line_text, len(f) AS field_count,
           f[1] AS origin, f[2] AS dest, f[3] AS depart, f[4] AS arrive,
           {minutes_sql("f[3]")} AS depart_min, {minutes_sql("f[4]")} AS arrive_min, {price("f[5]")} AS price
    FROM (SELECT *, string_split(trim(line_text, ' ' || chr(9) || chr(10) || chr(13)), ',') AS f FROM {lines_table})),
flights AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY {partition_prefix}origin, dest ORDER BY line_no) - 1)::INT AS option_no,
           count(*) OVER (PARTITION BY {partition_prefix}origin, dest) AS option_count
    FROM parsed WHERE field_count = 5 AND depart_min IS NOT NULL AND arrive_min IS NOT NULL AND price IS NOT NULL)"""


def offers_sql(trips_query: str, stride: int = 1, max_options: int | None = 10) -> str:
    """Build a query for the flight options of each gene (``slot``).

    ``trips_query`` must return ``group_id, hub, pos, n, origin``. In the result, ``arr`` and ``dep`` are the arrival
    and departure times at the hub, in minutes after midnight.
    """
    option_filter = f" AND f.option_no < {max_options}" if max_options else ""
    return f"""
    SELECT t.group_id, t.hub, t.n, {stride} * t.pos AS slot, f.*, f.arrive_min AS arr, NULL AS dep
    FROM ({trips_query}) t JOIN flights f ON f.origin = t.origin AND f.dest = t.hub{option_filter}
    UNION ALL
    SELECT t.group_id, t.hub, t.n, {stride} * t.pos + 1, f.*, NULL, f.depart_min
    FROM ({trips_query}) t JOIN flights f ON f.origin = t.hub AND f.dest = t.origin{option_filter}"""


def trip_optimum_sql(trips_query: str, stride: int = 1) -> str:
    """Build the ``optimum`` CTE with the cheapest schedule per ``group_id`` and ``hub``.

    See :func:`offers_sql` for the columns that ``trips_query`` must return.
    """
    return offer_optimum_sql(offers_sql(trips_query, stride), "hub", stride)


def offer_optimum_sql(offers_query: str, per: str, stride: int = 1) -> str:
    """Build the ``optimum`` CTE with the cheapest schedule for each ``group_id`` and ``per`` value.

    The query enumerates every pair of latest-arrival and earliest-departure limits.
    """
    return f"""
choices AS MATERIALIZED (
    SELECT group_id, {per}, n, slot, option_no, sum(price)::BIGINT AS fare, max(arr) AS arr, max(dep) AS dep,
           (sum(price) + coalesce(max(dep), 0) - coalesce(max(arr), 0))::BIGINT AS value
    FROM ({offers_query}) GROUP BY group_id, {per}, n, slot, option_no
    HAVING count(*) = CASE WHEN {stride} = 1 AND slot BETWEEN 1 AND n - 1 THEN 2 ELSE 1 END),
unbeaten AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY group_id, {per}) AS trip, * FROM choices c
    WHERE NOT EXISTS (
        SELECT 1 FROM choices o
        WHERE o.group_id = c.group_id AND o.{per} = c.{per} AND o.slot = c.slot AND o.value < c.value
          AND coalesce(o.arr <= c.arr, true) AND coalesce(o.dep >= c.dep, true))),
tightest AS (
    SELECT trip, max(arr) AS least_arr, min(dep) AS greatest_dep
    FROM (SELECT trip, min(arr) AS arr, max(dep) AS dep FROM unbeaten GROUP BY trip, slot) GROUP BY trip),
limits AS (
    SELECT * FROM (SELECT DISTINCT trip, arr AS latest FROM unbeaten JOIN tightest USING (trip) WHERE arr >= least_arr)
    JOIN (SELECT DISTINCT trip, dep AS earliest FROM unbeaten JOIN tightest USING (trip) WHERE dep <= greatest_dep)
    USING (trip)),
best_limits AS (
    SELECT trip, latest, earliest,
           sum(value) + n * (latest - earliest) + CASE WHEN latest > earliest THEN 50 ELSE 0 END AS cost
    FROM (SELECT trip, n, latest, earliest, slot, min(value) AS value
          FROM limits JOIN unbeaten USING (trip)
          WHERE coalesce(arr <= latest, true) AND coalesce(dep >= earliest, true) GROUP BY ALL)
    GROUP BY trip, n, latest, earliest HAVING count(*) = {stride} * (n - 1) + 2
    QUALIFY cost = min(cost) OVER (PARTITION BY trip)),
optimum AS (
    SELECT group_id, {per}, n, list_resize(list(option_no ORDER BY slot), 2 * n, 0) AS genes, sum(fare)::BIGINT AS fare,
           (CASE WHEN latest > earliest THEN 50 ELSE 0 END)::BIGINT AS surcharge, cost::BIGINT AS cost
    FROM (SELECT * FROM best_limits JOIN unbeaten USING (trip)
          WHERE coalesce(arr <= latest, true) AND coalesce(dep >= earliest, true)
          QUALIFY row_number() OVER (PARTITION BY trip, latest, earliest, slot ORDER BY value, option_no) = 1)
    GROUP BY group_id, {per}, n, latest, earliest, cost
    QUALIFY row_number() OVER (PARTITION BY group_id, {per} ORDER BY genes) = 1)"""


FLIGHTS = flights_sql("timetable_lines")

ROSTER = """
roster AS (
    SELECT group_id, (i - 1)::INT AS pos, len(members)::INT AS n,
           members[i].traveller AS traveller, members[i].origin AS origin
    FROM (SELECT *, generate_subscripts(members, 1) AS i FROM travel_groups))"""

CURRENT_ROSTER = """
current_roster AS (
    SELECT * FROM roster_entries
    QUALIFY row_number() OVER (PARTITION BY group_id, pos ORDER BY entered_at DESC, entry_id DESC) = 1)"""

REQUESTED_GROUPS = """
named AS (
    SELECT DISTINCT * FROM (
        SELECT request_id, requested_at, unnest(string_split(group_ids, ',')) AS group_id FROM plan_requests)
    WHERE group_id != '')"""

BATCHES = """
batches AS (
    SELECT *, (group_no % 4)::INT AS batch_id
    FROM (SELECT *, row_number() OVER (ORDER BY group_seq, group_id) - 1 AS group_no FROM travel_groups))"""

MERGED_LINES = """
merged_lines AS (
    SELECT line_no, IF(c.change_id IS NULL, l.line_text, c.line_text) AS line_text, l.line_text AS loaded_text
    FROM timetable_lines l
    FULL JOIN (SELECT * FROM timetable_changes
               QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY changed_at DESC, change_id DESC) = 1) c
    USING (line_no)
    WHERE c.change_id IS NULL OR c.line_text IS NOT NULL)"""

SEATS = f"""{FLIGHTS}, {ROSTER},
seats AS (
    SELECT r.*, coalesce(o.option_count, 0) AS out_count, coalesce(b.option_count, 0) AS return_count
    FROM roster r
    LEFT JOIN flights o ON o.origin = r.origin AND o.dest = 'HUB' AND o.option_no = 0
    LEFT JOIN flights b ON b.origin = 'HUB' AND b.dest = r.origin AND b.option_no = 0)"""

BOUNDS = f"""{SEATS},
bounds AS (
    SELECT group_id, n, slot::INT AS slot,
           (least(10, out_counts[slot + 1], IF(slot > 0, return_counts[slot], NULL)) - 1)::INT AS hi
    FROM (SELECT group_id, n, unnest(range(2 * n)) AS slot, out_counts, return_counts
          FROM (SELECT group_id, n, list(out_count ORDER BY pos) AS out_counts,
                       list(return_count ORDER BY pos) AS return_counts
                FROM seats GROUP BY group_id, n HAVING min(least(out_count, return_count)) > 0)))"""

VALID = f"""{BOUNDS},
valid AS (
    SELECT c.*, b.n FROM candidates c JOIN bounds b USING (group_id)
    WHERE len(genes) = 2 * n AND genes[slot + 1] BETWEEN 0 AND hi
    GROUP BY ALL HAVING count(*) = 2 * n)"""

LEGS = f"""{VALID},
legs AS (
    SELECT v.*, r.pos, r.traveller, r.origin,
           o.line_no AS out_line_no, o.depart AS out_depart, o.arrive AS out_arrive, o.price AS out_price,
           o.depart_min AS out_depart_min, o.arrive_min AS out_arrive_min,
           b.line_no AS return_line_no, b.depart AS return_depart, b.arrive AS return_arrive, b.price AS return_price,
           b.depart_min AS return_depart_min, b.arrive_min AS return_arrive_min,
           max(o.arrive_min) OVER (PARTITION BY candidate_id) - o.arrive_min AS arrival_wait,
           b.depart_min - min(b.depart_min) OVER (PARTITION BY candidate_id) AS departure_wait
    FROM valid v JOIN roster r USING (group_id)
    JOIN flights o ON o.origin = r.origin AND o.dest = 'HUB' AND o.option_no = genes[r.pos + 1]
    JOIN flights b ON b.origin = 'HUB' AND b.dest = r.origin AND b.option_no = genes[r.pos + 2])"""

SCORED = f"""{LEGS},
scored AS (
    SELECT *, fare + wait + surcharge AS cost,
           row_number() OVER (PARTITION BY group_id ORDER BY fare + wait + surcharge, genes, candidate_id) AS rank_no
    FROM (SELECT candidate_id, group_id, genes, created_at, n, sum(out_price + return_price)::BIGINT AS fare,
                 max(out_arrive_min) AS latest_arrival, min(return_depart_min) AS earliest_departure,
                 sum(arrival_wait + departure_wait)::BIGINT AS wait,
                 IF(max(out_arrive_min) > min(return_depart_min), 50, 0)::BIGINT AS surcharge
          FROM legs GROUP BY candidate_id, group_id, genes, created_at, n))"""

BEST_LEGS = f"""{SCORED},
best_legs AS (SELECT * FROM legs WHERE candidate_id IN (SELECT candidate_id FROM scored WHERE rank_no = 1))"""

HUB_TRIPS = "SELECT *, 'HUB' AS hub FROM roster"
OPTIMUM = f"{FLIGHTS}, {ROSTER}, {trip_optimum_sql(HUB_TRIPS)}"
