"""Outreach funnel analytics on Apache Spark.

Reachline loads email outreach feeds about healthcare providers (HCPs), conforms them into a star
schema and reports who dropped out of the funnel, where, why, and which team owns the drop-off.
"""

__version__ = "0.1.0"
