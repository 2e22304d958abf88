"""Moving the rows of a project's groups once.

Projects have nearly as many groups in a week as listings, so combining rows before the shuffle
saves nothing and only widens them by the sums. Here rows travel as they are, once, and all
groups within a project and week are then made where its rows lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from listingpulse.operators.panel import WEEK

GROUP = "_group"


def dealt_by_project(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` dealt to tasks by week and project, with ``_group``, a hash of their ``keys``.

    Group by ``_group`` and the keys: numbers sort faster than texts, which are then
    compared only between rows of one hash, and the keys still tell all groups apart.
    """
    return rows.repartition(WEEK, "project_uid").selectExpr("*", f"xxhash64({', '.join(keys)}) AS {GROUP}")
