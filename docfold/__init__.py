"""docfold: fold a relational research-file catalogue into search-index documents on Spark.

The catalogue is seven staging tables (files, participants, publications, release rows and
metadata types, plus two bridge tables).  The library denormalises them, folds the joined rows
into one document per public file id, derives index change sets (upserts and deletes) for the
whole catalogue, one file or one release, applies them to an index table or exports them as bulk
JSON, and produces audit and data-quality reports.  Every step is a DataFrame transformation, so
Catalyst plans the joins and aggregations and the work scales out with the cluster.
"""

from docfold.sources.staging import Staging, read_staging

__all__ = ["Staging", "read_staging"]
