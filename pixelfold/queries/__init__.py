"""Named entry points that run a job with its default settings on a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Those that write results also take ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. Each query's ``..._SQL`` constant, where present, is a
DuckDB reference implementation that the tests compare it against.
"""

# Base directories for resolving relative paths in manifests and file lists.
TRAIN_ROOT = "/DATA/train_images"
LIST_ROOT = "/DATA"
