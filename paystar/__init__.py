"""paystar: a Spark engine for social-benefit payment records.

Raw payment files are normalized into a star of ``payments``, ``beneficiaries``
and ``municipalities``; integrity jobs check its keys; a per-municipality
beneficiary counter is kept current in batch or as a stream; and a set of
reports answers questions about spend, head counts, trends and dependency.

Every job is a DataFrame plan: Catalyst prunes columns, pushes the date range
filters to the Parquet scan and chooses joins, so the same code runs on a
laptop and on a cluster.
"""

from paystar.schema import Star, read_star

__all__ = ["Star", "read_star"]
