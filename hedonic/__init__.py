"""Exploratory price analysis of house-sale tables on Spark.

The package is organised by layer:

* ``sources``   -- table schemas, readers, CSV writers and the delivered-CSV parser;
* ``functions`` -- small column-expression helpers built from Spark built-ins;
* ``operators`` -- reusable DataFrame -> DataFrame transformations (group means,
  quantile cutoffs, cohorts, correlations, gap-filled matrices, change feeds ...);
* ``plans``     -- the analyses themselves, each a function of ``(spark, root)``
  that reads the tables under ``root`` and returns a lazy DataFrame;
* ``streaming`` -- Structured Streaming versions of the analyses.

Every operator is lazy and is expressed with Spark's built-in expressions, so the
same code runs on ``local[*]`` and on a cluster.
"""

__version__ = "0.1.0"
