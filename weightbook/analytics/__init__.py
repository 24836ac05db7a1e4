"""Analytical queries on indices and their constituents.

Most functions take a refined DataFrame: either the published table or `operators.refinement.refine_range`
applied to the raw history. In the latter case, Catalyst prunes the columns that the query does not use.
"""
