"""Plans: DataFrame-in, DataFrame-out builders for every job."""
