"""Operators that prepare text for training language models, each as a Spark job."""
