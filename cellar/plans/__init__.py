"""Named jobs and queries: each reads the tables of a data folder and
returns a DataFrame plan built from the operators."""
