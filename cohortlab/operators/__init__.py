"""DataFrame transformations and models fitted on DataFrames."""
