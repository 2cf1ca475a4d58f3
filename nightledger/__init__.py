"""Short-term-rental snapshot analytics on Apache Spark.

A *snapshot* is one city's listings and booking calendar as published in one month. The library
discovers snapshot files, tracks pending downloads, loads the data, and transforms it into daily
summaries, booking vintages and market indicators.

``functions``
    Column expressions for prices, rates, dates, paths and HTML.
``operators`` and ``models``
    DataFrame transformations.
``sources`` and ``sinks``
    File and table readers and writers.
``plans`` and ``streaming``
    Batch and incremental ETL jobs.
``queries``
    Predefined reports over a directory of Parquet tables.
``llm``
    An optional subpackage that prepares text corpora for training language models.
"""

__version__ = "0.2.0"
