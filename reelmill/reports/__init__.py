"""Reports on the fact table, implemented as DataFrame transformations.

A parameter named ``fact`` takes fact rows. One named ``rows`` also accepts pre-aggregated totals
(see ``reelmill.operators.totals``) that include the report's grouping columns. String comparisons
are exact, means are unrounded, and every ranking has a documented tie-breaker.
"""
