"""Link analysis and shared-word graphs on Spark DataFrames."""

from linkloom.operators.graph import Graph

__all__ = ["Graph"]
__version__ = "0.1.0"
