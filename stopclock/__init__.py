"""Punctuality and reliability analytics for scheduled departures, on Spark.

Polls of a "next departures" service are validated and flattened (``collection``), deduplicated to
one row per departure (``history``), aggregated (``marts``) and formatted for charts (``dashboard``).
``plans`` chains these steps into batch jobs that persist their results; ``streaming`` runs them
continuously; ``analysis`` and ``models`` provide further analyses of the same data.
"""

__version__ = "0.1.0"
