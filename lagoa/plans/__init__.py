"""Data lake pipelines: bronze, silver and gold loads, incremental updates and audits."""
