"""DuckDB SQL equivalents of the exact queries in :mod:`flockplan.queries.reports`."""

from flockplan.queries.dataset_sql import BATCHES, BEST_LEGS, LEGS, SCORED

POPULATION_STATS = f"""WITH {SCORED}
SELECT c.group_id, count(*) AS candidate_count, count(*) FILTER (c.genes IS NULL) AS void_count,
       count(cost) AS valid_count, count(DISTINCT s.genes[:n + 1]) AS distinct_schedules,
       min(cost) AS min_cost, max(cost) AS max_cost, avg(cost) AS mean_cost, stddev_pop(cost) AS stddev_cost
FROM candidates c LEFT JOIN scored s USING (candidate_id) GROUP BY c.group_id"""

FARE_WAIT_FRONTIER = f"""WITH {SCORED},
pairs AS (SELECT group_id, fare + surcharge AS money, wait, min(candidate_id) AS candidate_id FROM scored GROUP BY ALL)
SELECT * FROM pairs
QUALIFY coalesce(wait < min(wait) OVER (
    PARTITION BY group_id ORDER BY money, wait ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"""

COST_WEIGHT_SWEEP = f"""WITH {SCORED}
SELECT group_id, wait_pct, candidate_id, money, wait, 100 * money + wait_pct * wait AS weighted_cost
FROM (SELECT *, fare + surcharge AS money, unnest([0, 25, 50, 100, 200, 400]) AS wait_pct FROM scored)
QUALIFY row_number() OVER (PARTITION BY group_id, wait_pct ORDER BY weighted_cost, genes, candidate_id) = 1"""

BEST_COST_HISTORY = f"""WITH {SCORED}
SELECT candidate_id, group_id, row_number() OVER attempts AS attempt_no, cost,
       min(cost) OVER (attempts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - cost AS improvement
FROM scored WINDOW attempts AS (PARTITION BY group_id ORDER BY created_at, candidate_id)
QUALIFY coalesce(improvement > 0, true)"""

FREQUENT_FLIGHTS = f"""WITH {LEGS}
SELECT line_no, origin, dest, count(*) AS use_count
FROM (SELECT unnest([out_line_no, return_line_no]) AS line_no FROM legs) JOIN flights USING (line_no)
GROUP BY line_no, origin, dest QUALIFY 1000 * use_count >= sum(use_count) OVER ()"""

FLIGHT_LOADS = f"""WITH {BEST_LEGS}
SELECT line_no, origin, dest, count(*) AS seats, count(DISTINCT group_id) AS group_count, sum(price)::BIGINT AS spend
FROM (SELECT group_id, unnest([out_line_no, return_line_no]) AS line_no FROM best_legs) JOIN flights USING (line_no)
GROUP BY line_no, origin, dest"""

WAIT_BOTTLENECKS = f"""WITH {BEST_LEGS},
roles AS (
    SELECT origin, row_number() OVER (PARTITION BY group_id ORDER BY out_arrive_min DESC, pos) = 1 AS lands_last,
           row_number() OVER (PARTITION BY group_id ORDER BY return_depart_min, pos) = 1 AS leaves_first,
           sum(arrival_wait) OVER (PARTITION BY group_id) AS arrival_waits,
           sum(departure_wait) OVER (PARTITION BY group_id) AS departure_waits
    FROM best_legs)
SELECT origin, count(*) FILTER (lands_last) AS last_arrivals,
       sum(IF(lands_last, arrival_waits, 0))::BIGINT AS arrival_wait_caused,
       count(*) FILTER (leaves_first) AS first_departures,
       sum(IF(leaves_first, departure_waits, 0))::BIGINT AS departure_wait_caused
FROM roles GROUP BY origin"""

SPEND_ROLLUP = f"""WITH {BEST_LEGS}, {BATCHES}
SELECT CASE grouping(batch_id, origin) WHEN 0 THEN 'origin' WHEN 1 THEN 'batch' ELSE 'all' END AS grain,
       batch_id, origin, count(*) AS travellers, sum(out_price + return_price)::BIGINT AS fare,
       sum(arrival_wait + departure_wait)::BIGINT AS wait
FROM best_legs JOIN batches USING (group_id) GROUP BY ROLLUP (batch_id, origin) HAVING count(*) > 0"""
