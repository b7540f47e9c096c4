"""Keyed price-volatility engine on Spark DataFrames and Structured Streaming.

The engine turns landed coin catalogs and daily price histories into per-symbol
tick logs, keeps each symbol's running count, sum and sum of squares, derives a
volatility measure (the sum of squared deviations of prices from their mean),
and publishes the results as changelogs and as a keyed serving table.

Subpackages:

* ``functions`` -- column expressions: payload parsing, number formatting, moments.
* ``sources``   -- table and log readers/writers with declared schemas, keyed tables.
* ``operators`` -- DataFrame -> DataFrame operators, shared by batch and streaming.
* ``streaming`` -- Structured Streaming jobs built from the operators.
* ``plans``     -- runnable jobs that read a folder of landed tables.
"""

__version__ = "0.1.0"
