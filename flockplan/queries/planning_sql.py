"""DuckDB SQL equivalents of the exact queries in :mod:`flockplan.queries.planning`."""

from flockplan.queries.dataset_sql import (
    BATCHES,
    CURRENT_ROSTER,
    FLIGHTS,
    HUB_TRIPS,
    REQUESTED_GROUPS,
    OPTIMUM,
    trip_optimum_sql,
)

_PLANNED = """
planned AS (
    SELECT r.* EXCLUDE (n),
           o.option_no AS out_option, o.price AS out_price, o.depart AS out_depart, o.arrive AS out_arrive,
           b.option_no AS return_option, b.price AS return_price, b.depart AS return_depart, b.arrive AS return_arrive
    FROM optimum JOIN roster r USING (group_id)
    JOIN flights o ON o.origin = r.origin AND o.dest = 'HUB' AND o.option_no = genes[pos + 1]
    JOIN flights b ON b.origin = 'HUB' AND b.dest = r.origin AND b.option_no = genes[pos + 2])"""

CURRENT_ROSTER_OPTIMUM = f"""{FLIGHTS}, {CURRENT_ROSTER},
roster AS (
    SELECT group_id, row_number() OVER (PARTITION BY group_id ORDER BY pos) - 1 AS pos, traveller, origin,
           count(*) OVER (PARTITION BY group_id) AS n, current_roster.pos AS entered_pos
    FROM current_roster),
{trip_optimum_sql(HUB_TRIPS)}"""

PLAN_GROUP_TRAVEL = f"WITH {OPTIMUM}, {_PLANNED} SELECT * FROM planned"

PLAN_FLAT_ROSTER = f"""WITH {CURRENT_ROSTER_OPTIMUM}, {_PLANNED}
SELECT * EXCLUDE (entered_pos) REPLACE (entered_pos AS pos) FROM planned"""

PLAN_REQUESTED_GROUPS = f"""WITH {OPTIMUM}, {_PLANNED}, {REQUESTED_GROUPS}
SELECT request_id, planned.* FROM planned JOIN named USING (group_id)"""

PLAN_BATCHES = f"""WITH {OPTIMUM}, {_PLANNED}, {BATCHES}
SELECT batch_id, planned.* FROM planned JOIN batches USING (group_id)"""

RESUME_BATCHES = f"""WITH {OPTIMUM}, {BATCHES}
SELECT batch_id, IF(batch_id < 2, 1, 2) AS finished_in_run, count(*) AS group_count, count(cost) AS planned_groups,
       coalesce(sum(n), 0)::BIGINT AS traveller_rows, coalesce(sum(cost), 0)::BIGINT AS total_cost
FROM batches LEFT JOIN optimum USING (group_id) GROUP BY batch_id"""
