"""Campaign analytics on Apache Spark.

Small DataFrame functions for marketing-campaign data: read the landed CSV
exports, clean and combine them into one campaign table, profile data
quality, report spend and conversions, ingest the live feed with Structured
Streaming, and train, evaluate and track conversion models with MLlib.

Sub-packages:

* ``sources``   -- CSV readers and writers, stored tables, folder listings.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``ml``        -- feature stages, forests and evaluation.
* ``plans``     -- end-to-end jobs and the named queries built on them.
* ``streaming`` -- the live feed as streaming queries.
"""

__version__ = "0.1.0"
