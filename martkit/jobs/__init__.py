"""Ready-made jobs, one per published query.

Every job takes ``(spark, source_folder)``: a session and the folder holding
the raw source tables.  Jobs that write tables place them under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""
