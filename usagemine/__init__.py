"""usagemine: usage analytics and pattern mining over compute-cluster logs, on Spark.

The library reads execution logs (one record per program launch), batch-job
accounting exports and SQL dumps of job tables, and answers five questions:

* what is in a log (row count, schema, distinct values),
* how much CPU, wall time and memory each group, queue, host or module used,
* how one attribute is distributed over another (count matrices),
* what is used together (frequent itemsets, association rules, PMML export),
* what is run after what (sequential patterns).

Every operator is a function from DataFrame to DataFrame built from Spark SQL
expressions and ``pyspark.ml.fpm``, so operators chain with ``df.transform``
and Catalyst plans the whole job.  Sub-packages:

``sources``    readers and decoders for the raw log formats
``functions``  column expressions (labels, items, job-script and host-list parsing)
``operators``  filters, profiles, usage sums, matrices, baskets, rules, sequences
``sinks``      Parquet, CSV, TSV and PMML writers with read-back helpers
``plans``      end-to-end jobs over a folder of tables, one function per job
``streaming``  Structured Streaming versions of ingest and running totals
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
