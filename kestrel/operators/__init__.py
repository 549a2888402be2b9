"""Building blocks of the jobs: DataFrame in, DataFrame out."""
