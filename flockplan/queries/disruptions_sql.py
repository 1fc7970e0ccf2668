"""DuckDB SQL equivalents of the queries in :mod:`flockplan.queries.disruptions`."""

from flockplan.queries.dataset_sql import (
    FLIGHTS,
    HUB_TRIPS,
    MERGED_LINES,
    ROSTER,
    flights_sql,
    minutes_sql,
    offers_sql,
    offer_optimum_sql,
)

REPAIR_BOOKINGS = f"""WITH {MERGED_LINES}, {flights_sql("merged_lines")}, {ROSTER},
booked AS (
    SELECT group_id, 2 * pos AS slot, {minutes_sql("out_depart")} AS depart_min, {minutes_sql("out_arrive")} AS arrive_min
    FROM bookings
    UNION SELECT group_id, 2 * pos + 1, {minutes_sql("return_depart")}, {minutes_sql("return_arrive")} FROM bookings),
offers AS MATERIALIZED (
    SELECT o.*, b.slot IS NOT NULL AS kept
    FROM ({offers_sql(HUB_TRIPS, stride=2, max_options=None)}) o
    LEFT JOIN booked b USING (group_id, slot, depart_min, arrive_min)
    WHERE group_id IN (SELECT group_id FROM bookings)
    QUALIFY coalesce(line_no = min(line_no) FILTER (kept) OVER (PARTITION BY group_id, slot), option_no < 10)),
{offer_optimum_sql("FROM offers", "hub", stride=2)}
SELECT group_id, (slot // 2)::INT AS pos, IF(slot % 2 = 0, 'out', 'return') AS leg, kept, line_no, price,
       cost AS group_cost
FROM optimum JOIN offers USING (group_id) WHERE option_no = genes[slot + 1]"""

CANCELLATION_FALLBACKS = f"""WITH {FLIGHTS}, {ROSTER},
offers AS MATERIALIZED ({offers_sql(HUB_TRIPS)}),
taken AS MATERIALIZED (
    WITH {offer_optimum_sql("FROM offers", "hub")}
    SELECT DISTINCT group_id, line_no AS cancelled, cost AS planned_cost
    FROM optimum JOIN offers USING (group_id) WHERE option_no = genes[slot + 1]),
{offer_optimum_sql("FROM offers JOIN taken USING (group_id) WHERE line_no != cancelled", "cancelled")}
SELECT group_id, cancelled AS line_no, array_to_string(genes, ',') AS genes, cost, cost - planned_cost AS extra_cost
FROM taken LEFT JOIN optimum USING (group_id, cancelled)"""

CRITICAL_FLIGHTS = f"""
SELECT line_no, count(*) AS group_count, count(*) - count(cost) AS stranded_count,
       sum(extra_cost)::BIGINT AS total_extra_cost, max(extra_cost) AS worst_extra_cost
FROM ({CANCELLATION_FALLBACKS}) GROUP BY line_no"""

BACKTEST_PLAN_COSTS = f"""WITH {ROSTER},
days AS MATERIALIZED (SELECT DISTINCT changed_at::DATE AS day FROM timetable_changes),
daily_lines AS (
    SELECT day, line_no, line_text
    FROM (FROM days, timetable_lines UNION ALL BY NAME FROM days JOIN timetable_changes ON changed_at::DATE <= day)
    QUALIFY row_number() OVER (PARTITION BY day, line_no ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND contains(line_text, 'HUB')),
{flights_sql("daily_lines", per="day")},
offers AS MATERIALIZED (SELECT group_id, day, n, slot, option_no, price, arr, dep FROM ({offers_sql(HUB_TRIPS)})),
alike AS MATERIALIZED (
    SELECT group_id, day, min(day) OVER (PARTITION BY group_id, on_offer) AS solved_on
    FROM (SELECT group_id, day, sum(md5_number_lower((slot, option_no, price, arr, dep)::VARCHAR)) AS on_offer
          FROM offers GROUP BY group_id, day)),
{offer_optimum_sql("FROM offers JOIN alike USING (group_id, day) WHERE day = solved_on", "solved_on")},
runs AS (
    SELECT group_id, day, cost, cost - min(cost) OVER (PARTITION BY group_id) AS missed_saving,
           row_number() OVER (PARTITION BY group_id ORDER BY day)
           - row_number() OVER (PARTITION BY group_id, cost ORDER BY day) AS run
    FROM (SELECT group_id, day FROM travel_groups, days)
    LEFT JOIN alike USING (group_id, day) LEFT JOIN optimum USING (group_id, solved_on))
SELECT group_id, min(day) AS first_day, max(day) AS last_day, cost, missed_saving
FROM runs GROUP BY group_id, cost, missed_saving, run"""
