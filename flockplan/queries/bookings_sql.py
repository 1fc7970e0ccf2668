"""DuckDB reference queries for :mod:`flockplan.queries.bookings`."""

from flockplan.queries.dataset_sql import (
    BEST_LEGS,
    FLIGHTS,
    REQUESTED_GROUPS,
    OPTIMUM,
    minutes_sql,
    price,
)

_BOOKED = f"""
booked AS (
    SELECT DISTINCT group_id, pos, origin, booked_at,
           {price("out_price")} AS out_price, {price("return_price")} AS return_price,
           {minutes_sql("out_depart")} AS out_depart_min, {minutes_sql("out_arrive")} AS out_arrive_min,
           {minutes_sql("return_depart")} AS return_depart_min, {minutes_sql("return_arrive")} AS return_arrive_min
    FROM bookings)"""

AUDITED = f"""{FLIGHTS}, {_BOOKED},
audited AS (
    SELECT b.*, f.line_no, f.price AS listed_price
    FROM (SELECT group_id, pos, booked_at, 'out' AS leg, origin, 'HUB' AS dest,
                 out_depart_min AS depart_min, out_arrive_min AS arrive_min, out_price AS booked_price FROM booked
          UNION ALL
          SELECT group_id, pos, booked_at, 'return', 'HUB', origin, return_depart_min, return_arrive_min, return_price
          FROM booked) b
    LEFT JOIN flights f USING (origin, dest, depart_min, arrive_min)
    QUALIFY row_number() OVER (PARTITION BY group_id, pos, leg ORDER BY f.line_no) = 1)"""

CLOCK_MINUTES = f"""WITH {_BOOKED}
SELECT group_id, pos, out_depart_min, out_arrive_min, return_depart_min, return_arrive_min FROM booked"""

AUDIT_BOOKINGS = f"""WITH {AUDITED}
SELECT group_id, pos, leg, line_no, booked_price, listed_price,
       CASE WHEN depart_min + arrive_min + booked_price IS NULL THEN 'unreadable' WHEN line_no IS NULL THEN 'no_flight'
            WHEN booked_price != listed_price THEN 'price_differs' ELSE 'ok' END AS status
FROM audited"""

BOOKING_SAVINGS = f"""WITH {OPTIMUM}, {_BOOKED}
SELECT group_id, sum(out_price + return_price)::BIGINT AS booked_fare,
       (n * (max(out_arrive_min) - min(return_depart_min)) + sum(return_depart_min - out_arrive_min))::BIGINT
           AS booked_wait,
       booked_fare + booked_wait + IF(max(out_arrive_min) > min(return_depart_min), 50, 0) AS booked_cost,
       cost AS min_cost, booked_cost - cost AS saving
FROM booked JOIN optimum USING (group_id) GROUP BY group_id, n, cost
HAVING list(pos ORDER BY pos) = range(n)
   AND count(out_price + return_price + out_depart_min + out_arrive_min + return_depart_min + return_arrive_min) = n"""

UPSERT_ITINERARIES = f"""WITH {BEST_LEGS}, {REQUESTED_GROUPS},
kept AS (SELECT DISTINCT * EXCLUDE (booked_at) FROM bookings),
chosen AS (SELECT * FROM best_legs SEMI JOIN named USING (group_id))
SELECT *, 'kept' AS status FROM kept ANTI JOIN chosen USING (group_id)
UNION ALL
SELECT c.group_id, c.pos, c.traveller, c.origin, c.out_price::VARCHAR, c.out_depart, c.out_arrive,
       c.return_price::VARCHAR, c.return_depart, c.return_arrive, IF(k.pos IS NULL, 'inserted', 'updated')
FROM chosen c LEFT JOIN kept k ON k.group_id = c.group_id AND k.pos = c.pos"""
