"""hydrostream: Spark jobs for water-monitoring station telemetry.

Readings and station registrations arrive as keyed JSON records in two logs.
The package decodes and validates them, routes readings by type and threshold,
keeps per-station flow balances, reduces the registry to its current rows and
joins both into geolocated balances, in batch and in Structured Streaming.
"""

__all__ = ["configure_session", "work_dir"]

from hydrostream.session import configure_session, work_dir
