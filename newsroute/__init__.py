"""newsroute: news-section classification and reporting on Spark.

The package turns landed search-result pages into a cleaned, section-coded
corpus and topic messages, trains and evaluates a multiclass section
classifier with Spark ML, scores tables and message streams with the saved
model, and reports on logged predictions.  Every step is a DataFrame (or
Structured Streaming) transformation, so it runs unchanged from a laptop to a
large cluster.

Layout:

* ``functions``  - column expressions (number parsing, text cleaning, messages)
* ``sources``    - readers and writers (pages, corpus, dictionary, log, topic)
* ``operators``  - DataFrame to DataFrame steps (articles, splits, features,
  classifier, metrics, reports, positions)
* ``plans``      - whole jobs over a folder of tables, one function per job
* ``streaming``  - long-running jobs on the message topic and the log
"""

__version__ = "0.1.0"
