"""Composed jobs: k-means fits, evaluations, label jobs and reports."""
