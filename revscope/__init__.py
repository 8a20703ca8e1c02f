"""Analytics for wiki revision logs on Apache Spark: who changed which article, and when."""
