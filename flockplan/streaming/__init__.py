"""Structured Streaming jobs that update tables incrementally. Each can be stopped and resumed at any point."""

from flockplan.streaming.job import StreamJob
from flockplan.streaming.planning import BestCandidates, RequestLedger, RosterPlans

__all__ = [
    "BestCandidates",
    "RequestLedger",
    "RosterPlans",
    "StreamJob",
]
