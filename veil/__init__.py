"""veil: governed analytics on Spark.

Attribute-based row visibility, cell masking, policy binding through column
tags, report queries over nested data, metadata generation and integrity jobs,
all written as DataFrame / SQL plans that Catalyst optimises.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
