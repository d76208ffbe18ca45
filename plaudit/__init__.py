"""plaudit: app-review analytics on Apache Spark.

The package ingests landed app-store reviews, cleans and deduplicates them,
scores sentiment with a lexicon, finds topics with TF-IDF and K-Means, loads
a small warehouse (a bank dimension and a review fact table) and computes the
customer-experience reports.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.

Layout:

* ``functions``  -- column expressions (cleaning, parsing, rounding, labels).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``sources``    -- table, CSV, landed-payload, warehouse and manifest I/O.
* ``plans``      -- jobs that bind tables in a folder to the operators.
* ``streaming``  -- Structured Streaming versions of the payload jobs.
"""

__version__ = "0.1.0"
