"""clicklens: Spark DataFrame jobs for ad-click logs.

The library turns a mobile ad-click log into behavioural features (group
counts, distinct counts, click order, gaps between clicks, rolling distinct
counts, hashed token crosses), trains and scores install predictors
(a factorization machine trained online with FTRL and an embedding network),
and evaluates classifier scores.  Every operator is a DataFrame -> DataFrame
function, so the work stays on the executors and Catalyst plans it.

Layout:

* ``sources``   typed readers, validation and quarantine, stores and sinks
* ``functions`` Column builders: time parts, log bins, hashes, tokens
* ``operators`` DataFrame operators: group features, ordered sequences,
  rolling windows, splits, encoders, profiles, metrics
* ``plans``     end-to-end jobs that read tables and return results
* ``models``    factorization machine and embedding network
* ``streaming`` Structured Streaming ingest and per-batch feature jobs
"""

__version__ = "0.1.0"
