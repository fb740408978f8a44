"""loomstat: text, weather and ordered-series analytics as Spark DataFrame jobs."""
