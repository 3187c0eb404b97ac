"""regforge: a Spark-native tabular regression engine.

Load and profile record tables, clean them, derive and select features,
keep keyed feature tables, train and tune linear, random-forest and
gradient-boosted regressors with MLlib, measure accuracy and drift, and
score new records in batches or as a stream. Every step is a Spark plan:
rows stay in DataFrames, and only small fitted statistics reach the
driver.
"""

__version__ = "0.1.0"
