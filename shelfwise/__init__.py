"""shelfwise: marketplace seller analytics as Spark DataFrame jobs.

The package turns a seller's raw exports (order lines, the charge ledger,
advertising reports, warehouse and own stock, tariff rules) into stored,
de-duplicated tables and into the reports a seller runs every day: demand
and velocity, days of stock cover, purchase and cluster replenishment plans,
delivery cost, ad roll-ups, daily profit and pivot reports.

Layout:

* ``functions``  column expressions that clean text cells (numbers, dates,
  keys, names) and format measures;
* ``sources``    readers for the stored tables and for raw uploads;
* ``sinks``      idempotent writers (insert-if-absent, partition upsert,
  CSV and JSON-lines export);
* ``operators``  reusable DataFrame operators (first row per key, trailing
  window sums, even date fill, bracket lookup, latest snapshot);
* ``plans``      the business jobs, one module per domain;
* ``streaming``  the same loads driven by Structured Streaming.
"""

from shelfwise.settings import ReportSettings

__all__ = ["ReportSettings"]
