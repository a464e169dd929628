"""Column expression helpers. They are lazy and never trigger a Spark job."""
