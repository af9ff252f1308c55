"""pipewright: tabular machine-learning pipelines as Spark jobs.

Load and profile tables, handle missing values, encode and scale features,
vectorise text, split reproducibly, train and evaluate models, and score
tables or streams with a saved bundle -- all expressed with DataFrames,
Spark SQL, MLlib and Structured Streaming so the work scales with the cluster.
"""

__version__ = "0.1.0"
