"""shoplens: customer-behaviour analytics for online retail, built on Spark.

One library of DataFrame operators shared by batch jobs and Structured
Streaming.  It cleans and profiles shopper records, segments and scores
shoppers, flags churn risk, mines products bought together, clusters
shoppers, predicts satisfaction, detects anomalies and delivers the results
to files, relational tables and keyed stores.

Sub-packages:

* ``functions``  - column expressions (age group, spend tier, codes, parsing)
* ``sources``    - table, CSV, message and spool readers
* ``sinks``      - file, JDBC, keyed-store and message writers
* ``operators``  - DataFrame -> DataFrame building blocks
* ``ml``         - feature engineering, clustering, classification, anomalies
* ``streaming``  - streaming sources and stateful report queries
* ``plans``      - end-to-end jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
