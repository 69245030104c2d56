"""Analytics for coded news events ("actor 1 did something to actor 2 at a place") on Apache Spark.

``functions``  column expressions: dates, scores, labels, outlets, zones
``operators``  DataFrame transformations: cleaning, enrichment and analyses
``ml``         sentiment classification and event clustering
``sources``    schemas, medallion layers, the warehouse table, CSV files and scratch space
``plans``      batch jobs that read from and write to storage
``streaming``  streaming jobs that update tables from a live feed
``queries``    a ``(spark, data_dir)`` entry point for every analysis
``llm``        text corpus preparation for LLM training; optional, and no other subpackage depends on it
"""

__version__ = "0.2.0"
