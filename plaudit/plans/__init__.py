"""Jobs: each binds the tables of a data folder to the operators.

Every public job function takes ``(spark, root)``, where ``root`` is the
folder holding the Parquet tables, and returns a DataFrame.  Jobs that
write (CSV stages, warehouse loads, manifests, streams) write below a fresh
folder inside the cluster's shared ``spark.checkpoint.dir``.
"""
