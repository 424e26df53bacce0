"""Models trained with Spark ML on clean and merged trips: fare and duration regression, a tip
classifier, pickup zones by k-means, fare anomaly scores and a per-slot demand forecast."""
