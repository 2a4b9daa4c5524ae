"""tessera: pixel histograms, graph labelling and sparse matrices on Spark.

Subpackages:
    functions  - column expressions (parsing, offset codes, text rendering)
    sources    - readers and writers (tables, text lines, snapshots)
    operators  - DataFrame operators (histograms, relational, graph, matrix, tables)
    plans      - end-to-end queries and jobs taking (spark, data_dir)
    streaming  - incremental versions of the histogram and components jobs
"""

__version__ = "0.1.0"
