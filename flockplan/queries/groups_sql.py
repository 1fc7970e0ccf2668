"""DuckDB SQL equivalents of the queries in :mod:`flockplan.queries.groups`."""

from flockplan.queries.dataset_sql import (
    BATCHES,
    BOUNDS,
    CURRENT_ROSTER,
    REQUESTED_GROUPS,
    ROSTER,
    SEATS,
)

FLATTEN_GROUPS = f"WITH {ROSTER} SELECT group_id, pos, traveller, origin FROM roster"

COLLECT_ROSTERS = f"""WITH {CURRENT_ROSTER}
SELECT group_id, count(*)::INT AS group_size, string_agg(concat(traveller, '@', origin), ';' ORDER BY pos) AS members
FROM current_roster GROUP BY group_id"""

APPLY_PER_GROUP = f"""WITH {CURRENT_ROSTER}
SELECT group_id, pos, traveller, origin,
       (row_number() OVER (PARTITION BY group_id ORDER BY pos) - 1)::INT AS member_no,
       (row_number() OVER (PARTITION BY group_id, traveller, origin ORDER BY pos) - 1)::INT AS earlier_copies,
       (count(DISTINCT origin) OVER (PARTITION BY group_id, traveller))::INT AS name_origins
FROM current_roster"""

SELECT_GROUPS = f"""WITH {REQUESTED_GROUPS}
SELECT group_id, group_seq, coalesce(len(members), 0)::INT AS group_size, count(*) AS request_count
FROM travel_groups JOIN named USING (group_id) GROUP BY ALL"""

ASSIGN_BATCHES = f"WITH {BATCHES} SELECT group_id, group_no, batch_id FROM batches"

BATCH_MANIFEST = f"""WITH {BATCHES}
SELECT batch_id, count(*) AS group_count, coalesce(sum(len(members)), 0)::BIGINT AS traveller_count,
       string_agg(group_id, ',' ORDER BY group_no) AS group_ids
FROM batches GROUP BY batch_id"""

SEARCH_DOMAIN = f"WITH {BOUNDS} SELECT group_id, slot, 0 AS lo, hi FROM bounds"

FIND_UNPLANNABLE = f"""WITH {SEATS}, {REQUESTED_GROUPS}
SELECT group_id, pos, IF(out_count = 0, 'no_outbound_route', 'short_outbound_route') AS reason, origin,
       out_count AS option_count, out_count = 0 AS blocking
FROM seats WHERE out_count < 10
UNION ALL
SELECT group_id, pos, IF(return_count = 0, 'no_return_route', 'short_return_route'), origin,
       return_count, return_count = 0
FROM seats WHERE return_count < 10
UNION ALL
SELECT group_id, -1, 'no_members', NULL, NULL, true FROM travel_groups WHERE coalesce(len(members), 0) = 0
UNION ALL
SELECT DISTINCT group_id, -1, 'unknown_group', NULL, NULL, true FROM named ANTI JOIN travel_groups USING (group_id)"""
