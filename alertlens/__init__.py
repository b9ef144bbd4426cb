"""alertlens: incident-alert analytics on Spark.

Decodes alert records from a message bus (or its landed copy), removes
resends, splits each alert into a place line and a body, locates the place
through a gazetteer, classifies the body with a TF-IDF logistic regression
and shapes search documents and dashboard tables. Every step is a
DataFrame transformation, so the same code runs as a batch job or inside a
Structured Streaming query.
"""

__all__ = ["session", "schemas"]
