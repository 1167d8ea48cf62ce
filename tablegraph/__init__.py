"""tablegraph: build property graphs from relational tables with Spark.

A declared mapping turns catalog tables and CSV files into typed vertex and
edge DataFrames. Batches merge into the stored graph by idempotent upserts
that keep parallel edges, every edge's endpoints are checked, and the result
is exported as tables, CSV folders or nested JSON upsert documents. Every
step is an ordinary Spark job, so the same code runs on a laptop and on a
cluster.
"""

from tablegraph.model import Attribute, EdgeType, GraphSchema, VertexType

__all__ = ["Attribute", "EdgeType", "GraphSchema", "VertexType"]
