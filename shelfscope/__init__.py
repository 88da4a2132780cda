"""shelfscope: product catalogue and review analytics on Spark.

The library turns a catalogue export and ordered review exports into a ranked
product-health report. Every stage is a DataFrame transformation or a Spark ML
pipeline, so the same code runs on a laptop session and on a large cluster:

* ``sources``   - readers and writers for the exports and published outputs
* ``functions`` - Column expressions (parsing, text cleaning, scoring rules)
* ``operators`` - DataFrame-to-DataFrame operators and fitted models
* ``plans``     - end-to-end jobs that take a SparkSession and an input folder
* ``streaming`` - incremental versions of the cleaning and statistics jobs
"""

__version__ = "0.1.0"
