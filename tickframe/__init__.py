"""tickframe: market time-series analytics on Spark DataFrames.

The package loads landed exchange and data-provider feeds into tables, computes
rolling technical indicators and volatility regimes over many markets at once,
fits a pooled return model, ranks markets by score and turns signals, balances
and a FIFO lot ledger into order-plan tables.  It never contacts an exchange.

Layout:

* ``functions`` - reusable column expressions (rolling frames, time zones, casts).
* ``sources``   - readers and loaders of the landed feeds and stored tables.
* ``operators`` - DataFrame -> DataFrame operators (indicators, ledger, orders...).
* ``plans``     - end-to-end jobs that read a folder of tables and chain operators.
* ``streaming`` - Structured Streaming versions of the loaders.
"""

__version__ = "0.1.0"
