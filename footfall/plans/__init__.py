"""The analyses, each a lazy function of DataFrames."""
