"""Loading, cleaning and analysis of job postings on Apache Spark.

``functions`` provides column expressions, ``operators`` generic DataFrame transformations and
``sources`` readers and writers. ``plans`` and ``streaming`` combine them into runnable jobs.
"""
