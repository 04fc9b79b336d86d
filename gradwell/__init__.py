"""gradwell: sparse-model training and rating factorization on Spark DataFrames.

The package reads LIBSVM, coordinate-list (EntryList) and rating-triple text that
arrives as line tables, assembles sparse labeled examples, scales datasets up by
replication, trains linear, logistic and hinge-loss models by distributed
full-batch or mini-batch gradient descent, factorizes rating matrices by
alternating least squares, and reports predictions and quality metrics as
DataFrames.

Sub-packages:

* ``functions``  column expressions shared by the jobs (parsing, losses, vectors)
* ``sources``    readers of the raw line tables and the rating feed, and sinks
* ``operators``  table operators: assembly, replication, scoring, metrics, feed stats
* ``plans``      iterative jobs: gradient descent, ALS, whole experiments
* ``streaming``  Structured Streaming versions of the rating-feed jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
