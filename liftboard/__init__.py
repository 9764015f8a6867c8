"""Product analytics for a classifieds site on Spark: A/B tests and product-health metrics."""
