"""edgeloom: follower-graph analytics on Spark DataFrames.

The library reads directed edge lists (account ``src`` follows account ``dst``), cleans them,
and answers the usual questions about such a graph: degree tables and their statistics,
fewest-hop distances and diameters, short closed walks, connected components, GEXF export,
and the effect of follow/unfollow event streams on the graph.

Everything is written as DataFrame plans so Catalyst and adaptive execution choose the physical
strategy. Iterative algorithms write each round to the shared checkpoint folder, which cuts the
lineage and lets a stopped run resume.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
