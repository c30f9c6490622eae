"""quarry: analytics jobs over click logs, tweets, weather feeds and property graphs on Spark.

Every job is a plain function from DataFrames to DataFrames (``operators``) or a whole
job that reads named tables from a folder (``plans``). Column expressions live in
``functions``, readers and writers in ``sources`` and Structured Streaming jobs in
``streaming``.
"""

__version__ = "0.1.0"
