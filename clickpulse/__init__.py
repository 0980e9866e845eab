"""Click-stream analytics on Apache Spark.

Counts article clicks in tumbling event-time windows, in batch over archived
topics and files or live with Structured Streaming, and audits the topics,
logs and published counts around that job. Every transform is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
