"""Multi-class classifiers built on Spark ML, with cross-validated grid search.

Every fitted model is a ``PipelineModel`` that encodes features, classifies, and maps predictions to label names. The
random forest, support vector and naive Bayes models use only built-in Spark stages, so any Spark installation can load
them and ``transform`` a DataFrame that has the feature columns.
"""
