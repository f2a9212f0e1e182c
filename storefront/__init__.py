"""storefront: an online-shop data warehouse built on PySpark.

Raw order-database extracts are snapshotted into a Bronze layer, cleaned and
deduplicated into Silver, and modelled into a Gold star schema (a calendar,
Type 1 and Type 2 dimensions, six facts and reporting views).  Reports,
measures and dashboard datasets are DataFrame functions over Gold.
"""

__all__ = ["config"]
