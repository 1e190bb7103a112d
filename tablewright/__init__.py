"""Table cleaning, exploration and model building as Spark DataFrame jobs."""
