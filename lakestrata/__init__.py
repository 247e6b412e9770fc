"""lakestrata: layered (Raw, Silver, Gold) lakehouse jobs expressed as Spark DataFrame plans.

Raw records arrive in one envelope; the library keeps the latest version of each record,
derives keyed metric observations and dataset freshness, rolls them into daily marts and
checks every published layer against declared quality rules before building the next.
"""

from lakestrata.contract import ENVELOPE, ENVELOPE_COLUMNS, REQUIRED_COLUMNS

__all__ = ["ENVELOPE", "ENVELOPE_COLUMNS", "REQUIRED_COLUMNS"]
