"""DuckDB SQL equivalents of the queries in :mod:`flockplan.queries.streams` after all input has been processed."""

from flockplan.queries.bookings_sql import AUDITED
from flockplan.queries.dataset_sql import (
    FLIGHTS,
    REQUESTED_GROUPS,
    OPTIMUM,
    SCORED,
    flights_sql,
)
from flockplan.queries.planning_sql import CURRENT_ROSTER_OPTIMUM

_QUOTES = f"""
quotes AS (
    WITH {flights_sql("(SELECT DISTINCT change_id AS line_no, line_text FROM timetable_changes)")}
    SELECT c.*, f.origin, f.dest, f.depart_min, f.arrive_min, f.price
    FROM (SELECT DISTINCT * FROM timetable_changes) c LEFT JOIN flights f ON f.line_no = c.change_id)"""

STREAM_TIMETABLE_INGEST = f"""WITH {FLIGHTS}
SELECT origin, dest, option_no, line_no, depart_min, arrive_min, price FROM flights WHERE option_no < 10"""

STREAM_DAILY_FARES = f"""WITH {_QUOTES}
SELECT origin, dest, changed_at::DATE AS change_day, count(*) AS change_count, min(price) AS min_price,
       max(price) AS max_price, last(price ORDER BY changed_at, change_id) AS last_price
FROM quotes WHERE price IS NOT NULL GROUP BY ALL"""

STREAM_DISRUPTION_ALERTS = f"""WITH {_QUOTES}, {AUDITED}
SELECT group_id, pos, leg, line_no, count(*) AS disruptions,
       first(change_id ORDER BY changed_at, change_id) AS first_change_id,
       first(effect ORDER BY changed_at, change_id) AS kind
FROM (SELECT group_id, pos, leg, line_no, change_id, changed_at,
             CASE WHEN q.origin IS DISTINCT FROM a.origin OR q.dest != a.dest THEN 'removed'
                  WHEN q.depart_min != a.depart_min OR q.arrive_min != a.arrive_min THEN 'retimed' END AS effect
      FROM audited a JOIN quotes q USING (line_no) WHERE changed_at > booked_at)
WHERE effect IS NOT NULL GROUP BY ALL"""

STREAM_BEST_CANDIDATE = f"""WITH {SCORED}
SELECT group_id, count(*) OVER (PARTITION BY group_id) AS valid_count, candidate_id,
       array_to_string(genes, ',') AS genes, cost
FROM scored QUALIFY rank_no = 1"""

STREAM_PLAN_REQUESTS = f"""WITH {OPTIMUM}, {REQUESTED_GROUPS}
SELECT group_id, count(*) AS request_count, last(request_id ORDER BY requested_at, request_id) AS last_request_id,
       CASE WHEN group_seq IS NULL THEN 'unknown' WHEN cost IS NULL THEN 'unplannable' ELSE 'planned' END AS status,
       cost
FROM named LEFT JOIN travel_groups USING (group_id) LEFT JOIN optimum USING (group_id) GROUP BY ALL"""

STREAM_ROSTER_PLANS = f"""WITH {CURRENT_ROSTER_OPTIMUM}
SELECT group_id, count(*)::INT AS group_size, cost IS NOT NULL AS plannable, array_to_string(genes, ',') AS genes, cost
FROM current_roster LEFT JOIN optimum USING (group_id) GROUP BY group_id, optimum.genes, cost"""
