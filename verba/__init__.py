"""verba: contract-spending audits and campaign-response classifiers on Spark.

The library is a set of functions from DataFrames to DataFrames plus
``pyspark.ml`` stages. Query-level jobs live in ``verba.plans``; column
expressions in ``verba.functions``; readers and writers in
``verba.sources``; relational building blocks in ``verba.operators``;
feature encoding and forest tuning in ``verba.ml``; continuously running
jobs in ``verba.streaming``.
"""

__version__ = "0.1.0"
