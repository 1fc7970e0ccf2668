"""Schemas for the input tables and for outputs shared across jobs."""

TIMETABLE_LINES = "line_no bigint, line_text string"
TIMETABLE_CHANGES = (
    "change_id bigint, line_no bigint, line_text string, changed_at timestamp_ntz"
)
TRAVEL_GROUPS = "group_id string, group_seq bigint, members array<struct<traveller: string, origin: string>>"
ROSTER_ENTRIES = "entry_id bigint, group_id string, pos int, traveller string, origin string, entered_at timestamp_ntz"
CANDIDATES = (
    "candidate_id bigint, group_id string, genes array<int>, created_at timestamp_ntz"
)
PLAN_REQUESTS = "request_id bigint, group_ids string, requested_at timestamp_ntz"
MEETING_AIRPORTS = "airport string, airport_name string"
FLIGHT_CAPACITIES = "line_no bigint, seats bigint"

TEXT_ITINERARY = (
    "group_id string, pos int, traveller string, origin string, "
    "out_price string, out_depart string, out_arrive string, "
    "return_price string, return_depart string, return_arrive string"
)
BOOKINGS = f"{TEXT_ITINERARY}, booked_at timestamp_ntz"

PLANNED_ITINERARY = (
    "group_id string, pos int, traveller string, origin string, "
    "out_option int, out_price bigint, out_depart string, out_arrive string, "
    "return_option int, return_price bigint, return_depart string, return_arrive string"
)
FINDINGS = "group_id string, pos int, reason string, origin string, option_count bigint, blocking boolean"
REJECTS_SCHEMA = "line_no bigint, line_text string, reason string"


def column_names(flat_schema: str) -> list[str]:
    """Return the column names of a DDL schema string. Nested types are not supported."""
    return [field.split()[0] for field in flat_schema.split(",")]
