"""bourse: daily stock-market analytics as Spark DataFrame jobs.

The package cleanses landed vendor and exchange payloads, loads them
incrementally into curated price and flow tables, computes per-ticker
time-series indicators for the whole market at once, condenses them into
point-in-time feature snapshots, and runs screens, a market-regime vote and
portfolio marks on those snapshots.

Sub-packages:

* ``sources``   - readers for stored tables and landed payloads, raw layer
* ``functions`` - column expressions shared by the operators
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - composed jobs (loads, rebuilds, reports, histories)
* ``streaming`` - Structured Streaming versions of the loaders
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
