"""Table operators: DataFrame-to-DataFrame functions that partition and shuffle on Spark."""
