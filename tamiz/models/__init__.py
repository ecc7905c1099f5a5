"""Models trained on stored sales. Aggregation and fitting run in Spark on the full dataset."""
