"""Customer segmentation and lifetime-value forecasting on Apache Spark."""
