"""tolk: monthly language-access reporting for talking-therapy services on Spark.

Providers deliver monthly files of referrals, people and appointments, sometimes more than
once per month. The library selects the current delivery of every provider-month, normalises
the coded fields, and computes the language-access reports: most requested languages, waits
to first and second treatment, interpreter presence, discharge reasons and treatment outcomes,
plus breakdowns, trends, data-quality profiles and pathway state tables. Reports are published
to month-partitioned tables with a refresh that is safe to rerun.

Every computation is a DataFrame plan of built-in Spark expressions; nothing is collected to the
driver except single scalars (the reporting anchor month, the most frequent pathway id).
"""

from tolk.sources.tables import Sources, load_sources
from tolk.operators.window import ReportWindow, reporting_window_for

__all__ = ["Sources", "load_sources", "ReportWindow", "reporting_window_for"]
