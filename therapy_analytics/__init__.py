"""Treatment-pattern analytics and drug-sales allocation on Spark.

From pharmacy and medical claims the library builds patient cohorts, drug
episodes, combination regimens and lines of therapy, and uses them to split
each brand's national quarterly sales by indication, patient segment and
line. Quarters without claims are modelled from launch dates, incidence and
uptake curves. Every operator is a ``DataFrame -> DataFrame`` transformation
built from Spark's own functions, so Catalyst plans the whole chain.
"""

from therapy_analytics.config import Scope, DEFAULT_SCOPE

__all__ = ["Scope", "DEFAULT_SCOPE"]
