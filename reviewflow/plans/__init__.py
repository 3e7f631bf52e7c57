"""Runnable reports and jobs: each takes a Spark session and the folder of the stored tables."""
