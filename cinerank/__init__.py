"""cinerank: a PySpark engine for movie-catalog search and learning to rank.

The package turns raw title and rating dumps, stored metadata responses,
movie vectors and a search-response log into a labelled learning-to-rank
table, trains and evaluates a LambdaRank ranker, and normalizes loosely
structured search responses.  Every operator is a function from DataFrames
to DataFrames, so Catalyst plans the work and it runs unchanged from a
laptop to a large cluster.

Layout:

* ``sources``    declared schemas, readers and writers of stage tables
* ``functions``  column expressions (JSON, text, dates, vectors)
* ``operators``  table-level operators grouped by stage
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.2.0"
