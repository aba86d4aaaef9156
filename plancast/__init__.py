"""plancast: many-series forecasting and planning as Spark DataFrame jobs.

The package turns raw event and relational tables into regular series,
backtests forecasts against naive baselines, and converts forecasts into
decision tables (inventory, allocation, cash refills, capacity, staffing,
pricing, maintenance).  Every operator is a plain function from DataFrames
to a DataFrame, so they compose with ``DataFrame.transform`` and stay
inside one lazy Catalyst plan.

Layout:

* ``functions``  column expressions: cleaning, calendar, time steps, metrics
* ``sources``    table readers and writers, staged tables, report export
* ``operators``  series operators: grids, fills, windows, forecasts, scores
* ``plans``      decision formulas that turn forecasts into plans
* ``streaming``  Structured Streaming jobs
* ``studies``    end-to-end jobs per domain, each taking (spark, root)
"""

__version__ = "0.1.0"
