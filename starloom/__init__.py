"""starloom: a Spark-native dimensional warehouse for retail order data.

Flat order extracts are landed as typed staging rows, turned into a star schema
(five dimensions with dense surrogate keys and a line-level fact), and served
through cubes, business measures, report datasets, data-quality checks,
profiling, history-keeping loads and streaming loads.  Everything is expressed
with the DataFrame / SQL / Structured Streaming APIs so that Catalyst plans the
work and the same code runs on a laptop or on a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
