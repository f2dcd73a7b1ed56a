"""zonecast: hourly demand forecasting by zone, built on Spark.

The library turns three raw inputs into a forecasting workload:

* trip records (a timestamped pickup point each),
* zone boundary polygons (WKT text), and
* daily station weather in long form.

It assigns pickups to polygons with a grid-indexed broadcast join, counts
them into a gap-filled zone-hour panel, adds calendar, lag, rolling and
weather features, and fits and scores linear and random-forest forecasters
with MLlib.  Every step is a DataFrame-to-DataFrame function so Catalyst sees
the whole plan.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
