"""kinship: which users behave alike, computed on Spark.

The library turns an interaction log (a wallet sending transactions to a
contract, a customer buying a part, ...) into weighted user-item edges,
removes noise with percentile cutoffs and deny lists, and scores every pair
of users that share an item with the exact binary cosine similarity

    similarity(u, v) = |C(u) & C(v)| / (sqrt(|C(u)|) * sqrt(|C(v)|))

where C(u) is the set of items left for user u after cleaning.

Every operator is a ``DataFrame -> DataFrame`` function so that steps
compose with ``DataFrame.transform`` and Catalyst sees one logical plan.
"""

from kinship.schema import (
    EDGE_COLUMNS,
    FROM,
    TO,
    WEIGHT,
)

__all__ = ["EDGE_COLUMNS", "FROM", "TO", "WEIGHT"]
