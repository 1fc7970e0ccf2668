"""DuckDB reference queries for :mod:`flockplan.queries.candidates`."""

from flockplan.queries.dataset_sql import BEST_LEGS, LEGS, SCORED, VALID

DROP_VOID_CANDIDATES = f"WITH {VALID} SELECT candidate_id, group_id, array_to_string(genes, ',') AS genes FROM valid"

DECODE_CANDIDATES = f"""WITH {VALID}
SELECT candidate_id, pos, group_id, origin, genes[pos + 1] AS out_option, genes[pos + 2] AS return_option,
       genes[2 * pos + 1] AS paired_out_option, genes[2 * pos + 2] AS paired_return_option
FROM valid JOIN roster USING (group_id)"""

RESOLVE_LEGS = f"""WITH {LEGS}
SELECT candidate_id, pos, group_id, out_line_no, out_depart_min, out_arrive_min, out_price,
       return_line_no, return_depart_min, return_arrive_min, return_price
FROM legs"""

TOTAL_FARE = f"WITH {SCORED} SELECT candidate_id, group_id, fare FROM scored"

MEETING_BOUNDS = f"WITH {SCORED} SELECT candidate_id, group_id, latest_arrival, earliest_departure FROM scored"

TOTAL_WAIT = f"WITH {SCORED} SELECT candidate_id, group_id, wait FROM scored"

SCHEDULE_COST = f"""WITH {SCORED}
SELECT candidate_id, group_id, fare, latest_arrival, earliest_departure, wait, surcharge, cost FROM scored"""

RENTAL_SURCHARGE = f"""WITH {SCORED}
SELECT group_id, count(*) AS candidate_count, count(*) FILTER (surcharge > 0) AS surcharged_count,
       min(cost) FILTER (surcharge > 0) AS best_with, min(cost) FILTER (surcharge = 0) AS best_without
FROM scored GROUP BY group_id"""

TRAVELLER_WAITS = f"WITH {LEGS} SELECT candidate_id, pos, group_id, arrival_wait, departure_wait FROM legs"

RANK_CANDIDATES = (
    f"WITH {SCORED} SELECT candidate_id, group_id, cost, rank_no FROM scored"
)

SELECT_ELITE = f"""WITH {SCORED}
SELECT group_id, rank_no::INT AS rank_no, candidate_id, array_to_string(genes, ',') AS genes, cost
FROM scored WHERE rank_no <= 10"""

BEST_CANDIDATE = f"""WITH {SCORED}
SELECT group_id, candidate_id, array_to_string(genes, ',') AS genes, cost FROM scored WHERE rank_no = 1"""

ITINERARY_TABLE = f"""WITH {BEST_LEGS}
SELECT group_id, pos, traveller, origin, out_price, out_depart, out_arrive, return_price, return_depart, return_arrive
FROM best_legs"""

ITINERARY_REPORT = rf"""WITH {BEST_LEGS}
SELECT group_id, pos,
       regexp_replace(concat_ws(' ', coalesce(traveller, ''), origin, out_depart, out_arrive, out_price,
                                return_depart, return_arrive, return_price), '[\r\n]', ' ', 'g') AS report_line
FROM best_legs"""

WRITE_ITINERARIES = f"""WITH {BEST_LEGS}
SELECT group_id, traveller, origin, out_price::VARCHAR AS out_price, out_depart, out_arrive,
       return_price::VARCHAR AS return_price, return_depart, return_arrive
FROM best_legs"""
