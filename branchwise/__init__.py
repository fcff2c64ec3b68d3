"""branchwise: Spark jobs for incident reporting across the branches of a restaurant chain.

Staff send workbooks of incidents, complaints, complaint closures and missed tasks. The library
conforms them into one fact table (``issues``) with a batch manifest (``uploads``), matches messy
branch spellings to a standard branch list, and computes the reports a chain runs on that table:
incident counts and trends, complaint breakdowns, task compliance against a schedule, closure rates,
rankings and period comparisons.

Every operator is a function from DataFrames to DataFrames and stays lazy; the ``plans`` package
holds whole jobs that read a table folder, and ``streaming`` holds the incremental versions.
"""

__all__ = ["catalogue", "functions", "operators", "plans", "sources", "streaming"]
