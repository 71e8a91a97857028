"""loomframe: composable Spark DataFrame jobs for messy tabular, text, graph and stream data.

Sub-packages:

- ``sources``   readers and writers (tables, partitions, delimited text, JSON envelopes, cell tables)
- ``functions`` Column-expression helpers (tolerant number parsing, list literals, labels, hashing)
- ``operators`` reusable DataFrame -> DataFrame operators (statistics, graphs, text, cells, models)
- ``plans``     the domain jobs, each a function ``(spark, data_dir) -> DataFrame``
- ``streaming`` Structured Streaming ingestion and upsert sinks
"""

__version__ = "0.1.0"
