"""Models that impute missing metadata and discover structure in it. All are trained by Spark jobs."""
