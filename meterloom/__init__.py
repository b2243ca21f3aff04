"""meterloom: back-fill and repair utility-meter history at fleet scale on Apache Spark.

The library turns provider exports into canonical reading series, stitches and cleans them,
prepends them to a home-automation recorder's hourly statistics, repairs meter swaps and
invalid jumps, rebuilds the running totals and shifts the five-minute statistics to match.
Every step is a DataFrame transformation keyed by sensor or series, so a run over a whole
fleet is one set of Spark jobs rather than a loop over households.
"""

__version__ = "0.1.0"
