"""Supervised learning from analyst labels and unsupervised topic discovery with Spark ML."""
