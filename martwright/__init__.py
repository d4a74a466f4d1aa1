"""martwright: a PySpark reporting engine for an order-management data set.

It reads eight raw source tables (regions, nations, customers, suppliers,
parts, part offers, orders and order lines), validates them, and builds five
aggregate reports ("marts") plus the lookups, audits and per-key statistics
they are made of.  Every report is a lazy DataFrame plan; writing, publishing
and streaming live in their own modules.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
