"""fareflow: flight-offer analytics as Spark jobs.

Offers collected from result pages are cleaned, classified, ranked and
de-duplicated into shortlists; search grids are planned against what has
already been saved; stored result pages and CSV snapshot trees are turned
into offer tables.  Every operator is a ``DataFrame -> DataFrame`` transform
(or a Spark job that writes one) so the whole flow runs on a cluster.
"""

__all__ = ["schema", "session"]
