"""Campaign and content engagement analytics on Spark.

The package turns raw campaign, message, delivery, short-link, visit, user and
content tables into a recipient-level engagement fact, a content catalogue and
monthly engagement reports.  Every step is a lazy ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst prunes, pushes down and
plans the whole chain; jobs in :mod:`reachlens.jobs` load sources, save stage
tables and write reports.
"""

from reachlens.period import Period

__all__ = ["Period"]
