"""Signal-versus-background classification of collision events on Spark.

`plans` contains the jobs, `operators` and `functions` the DataFrame transformations and column expressions they use,
`sources` the readers and writers, `models` and `learning` the classifiers and their training code, and
`streaming` the jobs that process files as they arrive.
"""

__version__ = "0.1.0"
