"""disruptext: turn news items about service disruptions into labelled corpora and classify them.

The package is a set of functions from DataFrame to DataFrame on the Spark DataFrame,
Spark ML and Structured Streaming APIs:

* ``functions``  column expressions for cleaning text (HTML stripping, normalisation, counts);
* ``operators``  DataFrame operators (document assembly, lexicon lookups, metrics, models);
* ``sources``    readers and writers (CSV corpora, lexicon files, text folders, JDBC, JSON);
* ``plans``      end-to-end jobs that read the alert tables from a folder and return a result;
* ``streaming``  incremental corpus maintenance and stream classification.
"""

__version__ = "0.1.0"
