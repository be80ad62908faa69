"""Analytics operators implemented as DataFrame transformations.

Operators expect orders, customers, products, geography and the ledger to have one row per key, as
returned by ``Catalog``. Monetary values stay decimal, so totals do not depend on partitioning.
"""
