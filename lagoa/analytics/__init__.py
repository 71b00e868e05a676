"""Market analyses and models built on the silver layer."""
