"""Spark jobs for thematic stock baskets.

Landed vendor responses become a membership event log of stocks joining and
leaving investment themes; the log answers point-in-time membership questions
in both directions, drives similarity-weighted daily theme returns and index
levels, and the vendor's daily attention series drives breakout signals.

Every job is a plain DataFrame transformation, so Catalyst plans the whole
chain at once and the same code runs on a laptop or a large cluster.
"""

__all__ = ["ADDED", "REMOVED"]

from thematic.schemas import ADDED, REMOVED
