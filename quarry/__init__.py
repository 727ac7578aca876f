"""quarry: table preparation, profiling, stratified splitting and regularized
additive effect models on Spark DataFrames."""

__version__ = "0.1.0"
